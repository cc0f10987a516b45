-- uses: audience_members
WITH cells AS (
    SELECT segments, metric, value
    FROM audience_members
    UNPIVOT (value FOR metric IN (
        age, income, total_amount, total_rewarded, total_bogo, total_discount, transactions_num,
        avg_order_size, avg_reward_size, avg_bogo_size, avg_discount_size
    ))
), boxes AS (
    SELECT segments, metric, quantile_cont(value, 0.25) AS q1, median(value) AS median, quantile_cont(value, 0.75) AS q3,
           1.5 * (q3 - q1) + 1e-9 AS reach
    FROM cells
    GROUP BY segments, metric
)
SELECT segments, metric, q1, median, q3,
       least(q1, min(value) FILTER (value >= q1 - reach)) AS whisker_low,
       greatest(q3, max(value) FILTER (value <= q3 + reach)) AS whisker_high,
       count(*) FILTER (value NOT BETWEEN q1 - reach AND q3 + reach) AS outliers
FROM cells
JOIN boxes USING (segments, metric)
GROUP BY segments, metric, q1, median, q3
