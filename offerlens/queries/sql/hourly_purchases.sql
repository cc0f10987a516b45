-- uses: normalize_events
SELECT person, if("time" = 0, 0.5, "time"::DOUBLE) AS at_hour,
       count(*) AS orders, coalesce(sum(amount::DECIMAL(18, 2)), 0) AS spent
FROM normalize_events
WHERE event = 'transaction'
GROUP BY ALL
