-- uses: attribute_offers
SELECT person, id_unique, offer_received_time, offer_viewed_time, offer_completed_time, offer_end_time,
       viewed_on_time, completed_on_time, completed_after_viewing
FROM attribute_offers
