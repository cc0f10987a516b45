-- uses: offer_outcomes
SELECT channel, offer_type,
       count(*) AS received,
       count(*) FILTER (seen) AS viewed,
       count(*) FILTER (earned) AS completed,
       viewed / received * 100 AS response_rate,
       coalesce(completed / nullif(viewed, 0) * 100, 0) AS conversion_rate
FROM (SELECT unnest(list_distinct(channels)) AS channel, offer_type, seen, earned FROM offer_outcomes)
GROUP BY channel, offer_type
