-- uses: feature_statistics, standard_scale
WITH measured AS (
    SELECT feature, round(avg(value), 6) + 0.0 AS scaled_mean, round(stddev_pop(value), 6) AS scaled_std
    FROM standard_scale
    GROUP BY feature
)
SELECT *, scaled_mean = 0 AND scaled_std = if("min" < "max", 1, 0) AS passed
FROM feature_statistics
JOIN measured USING (feature)
