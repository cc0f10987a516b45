-- uses: judged_lines
SELECT doc ->> 'id' AS id, doc ->> 'offer_type' AS offer_type, (doc ->> 'difficulty')::INTEGER AS difficulty,
       (doc ->> 'reward')::INTEGER AS reward, (doc ->> 'duration')::DOUBLE AS duration,
       doc ->> '$.channels[*]' AS channels, line_id
FROM judged_lines
WHERE feed = 'portfolio' AND verdict = 'accepted'
QUALIFY line_id = max(line_id) OVER (PARTITION BY id)
