-- uses: customer_rollup
SELECT count(*) AS customers,
       count(*) FILTER (offers_received > 0) AS received,
       count(*) FILTER (offers_received = 0) AS not_received,
       count(*) FILTER (offers_received > 0 AND offers_viewed > 0) AS viewed,
       count(*) FILTER (offers_received > 0 AND offers_viewed = 0) AS not_viewed,
       count(*) FILTER (offers_viewed > 0 AND offers_completed > 0) AS completed,
       count(*) FILTER (offers_viewed > 0 AND offers_completed = 0) AS not_completed,
       viewed / nullif(customers, 0) * 100 AS viewing_rate,
       completed / nullif(customers, 0) * 100 AS rewarded_rate
FROM customer_rollup
