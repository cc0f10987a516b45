-- uses: customer_features
SELECT * FROM customer_features WHERE COLUMNS(*) IS NOT NULL
