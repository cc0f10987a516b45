-- uses: load_portfolio_lines
SELECT * FROM portfolio
UNION ALL BY NAME
SELECT * EXCLUDE (line_id) FROM load_portfolio_lines ANTI JOIN portfolio USING (id)
