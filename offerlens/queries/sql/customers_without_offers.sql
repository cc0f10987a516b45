-- uses: attribute_offers
SELECT person FROM transcript EXCEPT SELECT person FROM attribute_offers
