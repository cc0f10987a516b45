-- uses: normalize_events, clean_profiles
SELECT person, became_member_on, age, gender, income, "time",
       id AS offer_id, duration AS offer_duration, reward AS offer_reward, amount, rewarded,
       if(event = 'offer completed', 1, 0) AS offer_completed,
       if(event = 'offer received', 1, 0) AS offer_received,
       if(event = 'offer viewed', 1, 0) AS offer_viewed,
       if(event = 'transaction', 1, 0) AS "transaction",
       if(offer_type = 'bogo', 1, 0) AS bogo,
       if(offer_type = 'discount', 1, 0) AS discount,
       if(offer_type = 'informational', 1, 0) AS informational
FROM normalize_events
LEFT JOIN clean_profiles USING (person)
LEFT JOIN portfolio USING (id)
