-- uses: normalize_events
SELECT person,
       count(*) AS events,
       count(*) FILTER (event = 'transaction') AS transactions_num,
       coalesce(sum(amount::DECIMAL(18, 2)), 0)::DOUBLE AS total_amount,
       coalesce(sum(rewarded::DECIMAL(18, 2)), 0)::DOUBLE AS reward_recorded,
       max("time") AS last_hour
FROM normalize_events
GROUP BY person
