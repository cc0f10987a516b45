-- uses: clean_profiles, offer_outcomes, customer_spend
SELECT gender, age, person, became_member_on, income,
       coalesce(any_value(total_amount), 0) AS total_amount,
       coalesce(sum(reward) FILTER (earned), 0)::DOUBLE AS total_rewarded,
       coalesce(any_value(transactions_num), 0) AS transactions_num,
       count(id) AS offers_received,
       count(id) FILTER (seen) AS offers_viewed,
       count(id) FILTER (earned) AS offers_completed,
       count(id) FILTER (offer_type = 'bogo') AS bogo_received,
       count(id) FILTER (offer_type = 'bogo' AND seen) AS bogo_viewed,
       count(id) FILTER (offer_type = 'bogo' AND earned) AS bogo_completed,
       count(id) FILTER (offer_type = 'discount') AS discount_received,
       count(id) FILTER (offer_type = 'discount' AND seen) AS discount_viewed,
       count(id) FILTER (offer_type = 'discount' AND earned) AS discount_completed,
       count(id) FILTER (offer_type = 'informational') AS informational_received,
       count(id) FILTER (offer_type = 'informational' AND seen) AS informational_viewed,
       coalesce(sum(reward) FILTER (offer_type = 'bogo' AND earned), 0)::DOUBLE AS total_bogo,
       coalesce(sum(reward) FILTER (offer_type = 'discount' AND earned), 0)::DOUBLE AS total_discount
FROM clean_profiles
LEFT JOIN customer_spend USING (person)
LEFT JOIN offer_outcomes USING (person)
GROUP BY gender, age, person, became_member_on, income
