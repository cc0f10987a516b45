-- uses: attribute_offers
SELECT * FROM attribute_offers
