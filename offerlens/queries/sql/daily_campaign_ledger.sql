-- uses: normalize_events
WITH daily AS (
    SELECT floor("time" / 24)::INTEGER AS "day",
           count(*) FILTER (event = 'offer received') AS received,
           count(*) FILTER (event = 'offer viewed') AS viewed,
           count(*) FILTER (event = 'offer completed') AS completed,
           count(*) FILTER (event = 'transaction') AS transactions,
           count(DISTINCT person) FILTER (event = 'transaction') AS buyers,
           coalesce(sum(amount::DECIMAL(18, 2)), 0) AS spent,
           coalesce(sum(rewarded::DECIMAL(18, 2)), 0) AS paid
    FROM normalize_events
    GROUP BY 1
)
SELECT * EXCLUDE (spent, paid), spent::DOUBLE AS revenue, paid::DOUBLE AS reward_recorded,
       sum(spent) OVER (ORDER BY "day")::DOUBLE AS cumulative_revenue,
       sum(paid) OVER (ORDER BY "day")::DOUBLE AS cumulative_reward
FROM daily
