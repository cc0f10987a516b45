-- uses: offer_outcomes
SELECT offer_type,
       CASE WHEN offer_type IS NULL THEN 'unknown_offer'
            WHEN offer_viewed_time <= 0 THEN 'never_viewed'
            WHEN offer_viewed_time < offer_completed_time THEN 'expired'
            WHEN offer_viewed_time = offer_completed_time THEN 'viewed_in_same_hour'
            ELSE 'viewed_afterwards' END AS reason,
       count(*) AS misattributed,
       coalesce(sum(reward), 0)::DOUBLE AS reward_wasted
FROM offer_outcomes
WHERE unearned
GROUP BY ALL
