-- uses: attribute_offers, hourly_purchases
WITH judged AS (
    SELECT *, EXISTS (
        SELECT 1 FROM attribute_offers o
        WHERE o.person = p.person AND 0 < offer_viewed_time AND offer_viewed_time < at_hour AND at_hour < offer_end_time
    ) AS influenced
    FROM hourly_purchases p
)
SELECT person,
       sum(if(influenced, orders, 0))::BIGINT AS influenced_purchases,
       sum(if(influenced, 0, orders))::BIGINT AS other_purchases,
       sum(if(influenced, spent, 0))::DOUBLE AS influenced_amount,
       sum(if(influenced, 0, spent))::DOUBLE AS other_amount
FROM judged
GROUP BY person
