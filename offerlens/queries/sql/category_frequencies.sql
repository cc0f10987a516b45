-- uses: attribute_offers
WITH occurrences(field, category) AS (
    SELECT 'event', event FROM transcript
    UNION ALL SELECT 'gender', gender FROM member_profile
    UNION ALL SELECT 'offer_type', offer_type FROM attribute_offers
)
SELECT field, category, count(*) AS frequency,
       row_number() OVER (PARTITION BY field ORDER BY count(*) DESC, category)::INTEGER AS "position",
       "position" > 1 AS after_top
FROM occurrences
WHERE category IS NOT NULL
GROUP BY field, category
