-- uses: event_ordinals
WITH paired AS (
    SELECT person, id, id_unique,
           coalesce(max("hour") FILTER (event = 'offer received'), 0) AS r,
           coalesce(max("hour") FILTER (event = 'offer viewed'), 0) AS v,
           coalesce(max("hour") FILTER (event = 'offer completed'), 0) AS c
    FROM event_ordinals
    GROUP BY ALL
)
SELECT person, id_unique,
       r AS offer_received_time, v AS offer_viewed_time, c AS offer_completed_time,
       id, offer_type, difficulty, reward, duration, channels,
       r + 24 * duration AS offer_end_time,
       if(v > 0, 1, 0) AS viewed_binary,
       if(v > 0 AND v < offer_end_time, 1, 0) AS viewed_on_time,
       if(c > 0, 1, 0) AS completed_binary,
       if(c > 0 AND c < offer_end_time, 1, 0) AS completed_on_time,
       if(v > 0 AND v < c AND c < offer_end_time, 1, 0) AS completed_after_viewing
FROM paired
LEFT JOIN portfolio USING (id)
