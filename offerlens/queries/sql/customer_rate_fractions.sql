-- uses: attribute_offers
SELECT person,
       avg(viewed_on_time) AS offers_rr,
       coalesce(avg(completed_after_viewing) FILTER (viewed_on_time = 1), 0) AS offers_cvr,
       coalesce(avg(viewed_on_time) FILTER (offer_type = 'bogo'), 0) AS bogo_rr,
       coalesce(avg(completed_after_viewing) FILTER (offer_type = 'bogo' AND viewed_on_time = 1), 0) AS bogo_cvr,
       coalesce(avg(viewed_on_time) FILTER (offer_type = 'discount'), 0) AS discount_rr,
       coalesce(avg(completed_after_viewing) FILTER (offer_type = 'discount' AND viewed_on_time = 1), 0) AS discount_cvr,
       coalesce(avg(viewed_on_time) FILTER (offer_type = 'informational'), 0) AS informational_rr
FROM attribute_offers
GROUP BY person
