-- uses: attribute_offers, hourly_purchases
SELECT o.person, id_unique,
       coalesce(sum(orders), 0)::BIGINT AS purchases,
       coalesce(sum(spent), 0)::DOUBLE AS spend,
       coalesce(sum(spent), 0) >= difficulty AS reached_difficulty,
       completed_on_time
FROM attribute_offers o
LEFT JOIN hourly_purchases p ON p.person = o.person AND at_hour >= offer_received_time AND at_hour < offer_end_time
WHERE offer_received_time != 0 AND offer_type IS NOT NULL
GROUP BY o.person, id_unique, difficulty, completed_on_time
