-- uses: normalize_events
SELECT person, id, event, if("time" = 0, 0.5, "time"::DOUBLE) AS "hour",
       id || '-' || (row_number() OVER (PARTITION BY person, id, event ORDER BY "time") - 1) || '.0' AS id_unique
FROM normalize_events
WHERE event IN ('offer received', 'offer viewed', 'offer completed') AND id IS NOT NULL
