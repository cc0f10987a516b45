-- uses: normalize_events
WITH sends AS (
    SELECT id, count(*) OVER (PARTITION BY person, id) AS times FROM normalize_events WHERE event = 'offer received'
)
SELECT count(*) AS total_sends,
       count(id) FILTER (times = 1) AS sent_once,
       count(id) FILTER (times > 1) AS sent_repeatedly,
       count(*) - count(id) AS sent_without_id
FROM sends
