-- uses: attribute_offers
SELECT row_number() OVER (ORDER BY person, id_unique)::INTEGER AS "position",
       person, id_unique, offer_received_time, offer_viewed_time, offer_completed_time, offer_end_time
FROM attribute_offers
WHERE completed_after_viewing = 1
QUALIFY "position" <= 5
