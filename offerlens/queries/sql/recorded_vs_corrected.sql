-- uses: customer_rollup
WITH steps(event, corrected) AS (
    SELECT 'offer received', sum(offers_received) FROM customer_rollup
    UNION ALL SELECT 'offer viewed', sum(offers_viewed) FROM customer_rollup
    UNION ALL SELECT 'offer completed', sum(offers_completed) FROM customer_rollup
)
SELECT event,
       (SELECT count(*) FROM transcript t WHERE t.event = steps.event) AS recorded,
       coalesce(corrected, 0)::BIGINT AS corrected
FROM steps
