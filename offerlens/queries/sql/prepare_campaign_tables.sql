-- uses: load_portfolio_lines, load_profile_lines, delivered_transcript
WITH portfolio AS (SELECT * FROM load_portfolio_lines),
     member_profile AS (SELECT * FROM load_profile_lines),
     transcript AS (SELECT * FROM delivered_transcript)
SELECT * FROM ({customer_features})
