-- uses: audience_members, offer_outcomes
WITH results AS (
    SELECT segments, id, offer_type, count(*) AS received, count(*) FILTER (earned) AS completed,
           completed / received AS success_rate
    FROM offer_outcomes
    JOIN audience_members USING (person)
    WHERE offer_type IN ('bogo', 'discount')
    GROUP BY segments, id, offer_type
)
SELECT segments,
       row_number() OVER (PARTITION BY segments ORDER BY success_rate DESC, received DESC, id)::INTEGER AS "position",
       * EXCLUDE (segments)
FROM results
QUALIFY "position" <= 3
