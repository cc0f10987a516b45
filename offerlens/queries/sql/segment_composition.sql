-- uses: audience_members
WITH categories AS (
    SELECT segments, attribute, level
    FROM audience_members
    UNPIVOT INCLUDE NULLS (level FOR attribute IN (gender, became_member_on))
)
SELECT segments, attribute, known.level,
       CASE attribute || known.level WHEN 'genderF' THEN 'Female' WHEN 'genderM' THEN 'Male' WHEN 'genderO' THEN 'Other'
            ELSE known.level END AS label,
       count(*) FILTER (own.level = known.level) AS customers,
       customers / count(*) AS share
FROM categories own
JOIN (SELECT DISTINCT attribute, level FROM categories WHERE level IS NOT NULL) known USING (attribute)
GROUP BY segments, attribute, known.level
