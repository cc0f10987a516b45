-- uses: judged_lines
SELECT doc ->> 'id' AS id, doc ->> 'gender' AS gender, (doc ->> 'age')::INTEGER AS age,
       (doc ->> 'became_member_on')::INTEGER AS became_member_on, (doc ->> 'income')::DOUBLE AS income, line_id
FROM judged_lines
WHERE feed = 'profile' AND verdict = 'accepted'
