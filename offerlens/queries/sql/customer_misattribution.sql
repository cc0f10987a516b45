-- uses: offer_outcomes, person_totals
SELECT person,
       count(*) FILTER (completed_on_time = 1) AS offers_completed_on_time,
       count(*) FILTER (unearned AND offer_type = 'bogo') AS bogo_completed_incorr,
       count(*) FILTER (unearned AND offer_type = 'discount') AS discount_completed_incorr,
       count(*) FILTER (NOT seen AND offer_type = 'informational') AS informational_incorr,
       coalesce(sum(reward) FILTER (unearned AND offer_type = 'bogo'), 0)::DOUBLE AS total_bogo_incorr,
       coalesce(sum(reward) FILTER (unearned AND offer_type = 'discount'), 0)::DOUBLE AS total_discount_incorr,
       any_value(reward_recorded) AS reward_recorded,
       coalesce(sum(reward) FILTER (earned), 0)::DOUBLE AS reward_attributed,
       coalesce(sum(reward) FILTER (unearned), 0)::DOUBLE AS reward_wasted
FROM offer_outcomes
JOIN person_totals USING (person)
GROUP BY person
