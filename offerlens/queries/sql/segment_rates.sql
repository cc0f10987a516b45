-- uses: audience_members
SELECT segments, metric, count(*) AS customers, avg(value) AS mean,
       avg(value) - 1.96 * stddev_samp(value) / sqrt(count(*)) AS ci_low,
       avg(value) + 1.96 * stddev_samp(value) / sqrt(count(*)) AS ci_high
FROM audience_members
UNPIVOT (value FOR metric IN (offers_cvr, bogo_cvr, discount_cvr, offers_rr, bogo_rr, discount_rr, informational_rr))
GROUP BY segments, metric
