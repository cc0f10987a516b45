-- uses: offer_outcomes, customer_misattribution
SELECT kind AS offer_type,
       if(kind = 'all', (SELECT coalesce(sum(reward_recorded), 0) FROM customer_misattribution), NULL) AS reward_recorded,
       coalesce(sum(reward) FILTER (earned), 0)::DOUBLE AS reward_attributed,
       coalesce(sum(reward) FILTER (unearned), 0)::DOUBLE AS reward_wasted
FROM (VALUES ('bogo'), ('discount'), ('all')) kinds(kind)
LEFT JOIN offer_outcomes o ON kind IN ('all', o.offer_type)
GROUP BY kind
