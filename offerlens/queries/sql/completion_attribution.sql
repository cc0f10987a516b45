-- uses: offer_outcomes
SELECT kind AS offer_type,
       count(*) FILTER (completed_binary = 1) AS recorded,
       count(*) FILTER (earned) AS attributed,
       count(*) FILTER (unearned) AS misattributed
FROM (VALUES ('bogo'), ('discount'), ('all')) kinds(kind)
LEFT JOIN offer_outcomes o ON kind IN ('all', o.offer_type)
GROUP BY kind
