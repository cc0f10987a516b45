-- uses: normalize_events
WITH hours AS (
    SELECT DISTINCT person, id, event, if("time" = 0, 0.5, "time"::DOUBLE) AS at_hour FROM normalize_events
), receipts AS (
    SELECT person, id, at_hour AS received_time FROM hours WHERE event = 'offer received'
), credited AS (
    SELECT r.person, r.id, received_time,
           min(at_hour) FILTER (event = 'offer viewed') AS viewed_time,
           min(at_hour) FILTER (event = 'offer completed') AS completed_time
    FROM hours h
    ASOF JOIN receipts r ON h.person = r.person AND h.id = r.id AND h.at_hour >= r.received_time
    GROUP BY ALL
)
SELECT credited.*, received_time + 24 * duration AS end_time,
       if(viewed_time < end_time, 1, 0) AS viewed_on_time,
       if(viewed_time < completed_time AND completed_time < end_time, 1, 0) AS completed_after_viewing
FROM credited
JOIN portfolio USING (id)
