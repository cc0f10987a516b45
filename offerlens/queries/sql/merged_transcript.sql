-- uses: delivered_transcript
SELECT * FROM transcript UNION ALL BY NAME SELECT * FROM delivered_transcript
