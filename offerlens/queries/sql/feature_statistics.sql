-- uses: encode_features
SELECT feature, avg(value) AS mean, stddev_pop(value) AS std, min(value) AS "min", max(value) AS "max"
FROM encode_features
GROUP BY feature
