-- uses: judged_lines
SELECT line_id, doc ->> 'person' AS person, doc ->> 'event' AS event, (doc ->> 'time')::INTEGER AS "time",
       doc ->> '$.value."offer id"' AS offer_id_spaced, doc ->> '$.value.offer_id' AS offer_id,
       (doc ->> '$.value.amount')::DOUBLE AS amount, (doc ->> '$.value.reward')::DOUBLE AS reward
FROM judged_lines
WHERE feed = 'transcript' AND verdict = 'accepted'
