-- uses: load_transcript_lines
SELECT person, event, "time",
       struct_pack("offer id" := offer_id_spaced, offer_id := offer_id, amount := amount, reward := reward) AS value
FROM load_transcript_lines
