-- uses: offer_outcomes
SELECT offer_type,
       count(*) AS received,
       count(*) FILTER (seen) AS viewed,
       count(*) FILTER (completed_binary = 1) AS completed_recorded,
       count(*) FILTER (earned) AS completed_attributed,
       coalesce(sum(reward) FILTER (earned), 0)::DOUBLE AS reward_attributed,
       coalesce(sum(reward) FILTER (unearned), 0)::DOUBLE AS reward_wasted
FROM offer_outcomes
WHERE offer_type IS NOT NULL
GROUP BY offer_type
