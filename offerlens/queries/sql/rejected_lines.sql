-- uses: judged_lines
SELECT feed, line_id, file_name, verdict AS reason, line FROM judged_lines WHERE verdict NOT IN ('accepted', 'blank')
