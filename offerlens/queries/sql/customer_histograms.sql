-- uses: customer_features, clean_profiles
WITH cells AS (
    SELECT feature, value
    FROM customer_features
    UNPIVOT (value FOR feature IN (
        age, income, offers_rr, bogo_rr, discount_rr, informational_rr, offers_cvr, bogo_cvr, discount_cvr
    ))
    UNION ALL
    SELECT 'became_member_on', became_member_on - DATE '1970-01-01' FROM clean_profiles WHERE became_member_on IS NOT NULL
), bins AS (
    SELECT feature, unnest(range(10))::INTEGER AS bin,
           min(value) - if(min(value) = max(value), 0.5, 0) AS lo,
           max(value) + if(min(value) = max(value), 0.5, 0) AS hi
    FROM cells
    GROUP BY feature
)
SELECT feature, bin, lo + bin * (hi - lo) / 10 AS bin_start, lo + (bin + 1) * (hi - lo) / 10 AS bin_end,
       count(*) FILTER (least(floor(10 * (value - lo) / (hi - lo)), 9) = bin) AS customers
FROM bins
JOIN cells USING (feature)
GROUP BY feature, bin, lo, hi
