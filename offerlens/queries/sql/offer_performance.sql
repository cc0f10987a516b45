-- uses: offer_outcomes
SELECT id, p.offer_type,
       count(DISTINCT person) AS people,
       count(person) AS received,
       count(*) FILTER (seen) AS viewed,
       count(*) FILTER (earned) AS completed,
       coalesce(viewed / nullif(received, 0) * 100, 0) AS response_rate,
       coalesce(completed / nullif(viewed, 0) * 100, 0) AS conversion_rate,
       coalesce(sum(p.reward) FILTER (earned), 0)::DOUBLE AS reward_attributed,
       coalesce(sum(p.reward) FILTER (unearned), 0)::DOUBLE AS reward_wasted
FROM portfolio p
LEFT JOIN offer_outcomes USING (id)
GROUP BY id, p.offer_type
