-- uses: judged_lines, load_transcript_lines
SELECT file_name, count(*) AS lines,
       count(*) FILTER (verdict = 'accepted') AS accepted,
       count(*) FILTER (verdict NOT IN ('accepted', 'blank')) AS rejected,
       count(*) FILTER (verdict = 'blank') AS blank,
       min("time") AS first_hour, max("time") AS last_hour,
       coalesce(sum(amount::DECIMAL(18, 2)), 0)::DOUBLE AS amount
FROM judged_lines
LEFT JOIN load_transcript_lines USING (line_id)
WHERE feed = 'transcript'
GROUP BY file_name
