-- uses: impute_customers
SELECT *, CASE WHEN bogo_cvr < 10 AND discount_cvr < 10 THEN 0 WHEN bogo_cvr > discount_cvr THEN 1 ELSE 2 END AS segments
FROM impute_customers
