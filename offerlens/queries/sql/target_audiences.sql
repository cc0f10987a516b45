-- uses: audience_members
WITH means AS (
    SELECT segments, avg(bogo_cvr::DECIMAL(18, 2)) AS bogo, avg(discount_cvr::DECIMAL(18, 2)) AS discount
    FROM audience_members
    GROUP BY segments
)
SELECT person, bogo_cvr, discount_cvr, segments,
       (segments + 1) || CASE WHEN bogo < 10 AND discount < 10 THEN '_disinterested'
                              WHEN bogo > discount THEN '_bogo-type'
                              WHEN bogo < discount THEN '_discount-type'
                              ELSE '_mixed' END AS segments_labeled
FROM audience_members
JOIN means USING (segments)
