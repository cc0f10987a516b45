-- uses: enrich_events, attribute_offers, customer_rollup
WITH counts AS (
    SELECT (SELECT count(*) FROM transcript) AS transcript_rows,
           (SELECT count(*) FROM enrich_events) AS enriched_rows,
           count(*) AS sends,
           count(*) - count(id) AS sends_without_id,
           (SELECT count(*) FROM attribute_offers) AS instance_rows,
           (SELECT count(*) FROM attribute_offers WHERE offer_received_time = 0) AS instances_without_receipt,
           (SELECT count(*) FROM member_profile) AS profile_rows,
           (SELECT count(*) FROM customer_rollup) AS customer_rows
    FROM normalize_events
    WHERE event = 'offer received'
)
SELECT *, enriched_rows = transcript_rows AND customer_rows = profile_rows
          AND instance_rows = sends - sends_without_id + instances_without_receipt AS passed
FROM counts
