-- uses: customer_features
SELECT feature, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS "min",
       quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75,
       max(value) AS "max"
FROM (SELECT COLUMNS(* EXCLUDE (person, gender, became_member_on))::DOUBLE FROM customer_features)
UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(*)))
GROUP BY feature
