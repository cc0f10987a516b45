-- uses: offer_outcomes
SELECT offer_type, count(*) AS completed, sum(reward)::DOUBLE AS reward_attributed,
       sum(reward) / nullif(sum(sum(reward)) OVER (), 0) AS reward_share
FROM offer_outcomes
WHERE earned
GROUP BY offer_type
