-- uses: merged_portfolio, merged_transcript
WITH portfolio AS (SELECT * FROM merged_portfolio),
     transcript AS (SELECT * FROM merged_transcript)
SELECT * FROM ({attribute_offers})
