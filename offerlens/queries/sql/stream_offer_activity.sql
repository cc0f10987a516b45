-- uses: normalize_events
WITH windowed AS (
    SELECT *, ((floor("time" / 6) - unnest(range(4))) * 6)::INTEGER AS window_start
    FROM normalize_events
    WHERE event IN ('offer received', 'offer viewed', 'offer completed')
)
SELECT window_start, id, offer_type,
       count(*) FILTER (event = 'offer received') AS received,
       count(*) FILTER (event = 'offer viewed') AS viewed,
       count(*) FILTER (event = 'offer completed') AS completed,
       coalesce(sum(rewarded::DECIMAL(18, 2)) FILTER (event = 'offer completed'), 0)::DOUBLE AS reward_recorded
FROM windowed
JOIN portfolio USING (id)
GROUP BY window_start, id, offer_type
