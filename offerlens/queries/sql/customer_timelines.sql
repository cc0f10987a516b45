-- uses: normalize_events
SELECT person,
       row_number() OVER (
           PARTITION BY person
           ORDER BY "time",
                    list_position(['offer received', 'offer viewed', 'transaction', 'offer completed'], event) NULLS LAST,
                    event, id NULLS LAST, amount NULLS LAST, rewarded NULLS LAST
       ) AS "position",
       "time", event, id, amount, rewarded
FROM normalize_events
