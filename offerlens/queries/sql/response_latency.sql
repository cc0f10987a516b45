-- uses: offer_outcomes
WITH delays(id, stage, delay) AS (
    SELECT id, 'view', offer_viewed_time - offer_received_time FROM offer_outcomes
    WHERE seen AND 0 < offer_received_time AND offer_received_time <= offer_viewed_time
    UNION ALL
    SELECT id, 'completion', offer_completed_time - offer_viewed_time FROM offer_outcomes WHERE earned
)
SELECT id, stage, count(*) AS n, avg(delay) AS mean_hours,
       quantile_cont(delay, 0.5) AS median_hours, quantile_cont(delay, 0.9) AS p90_hours
FROM delays
GROUP BY id, stage
