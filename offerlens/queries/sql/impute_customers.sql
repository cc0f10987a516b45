-- uses: customer_features
WITH genders AS (
    SELECT gender FROM customer_features WHERE gender IS NOT NULL GROUP BY gender ORDER BY count(*) DESC, gender LIMIT 1
)
SELECT * REPLACE (
    coalesce(gender, (SELECT gender FROM genders)) AS gender,
    coalesce(age, (SELECT median(age::DOUBLE) FROM customer_features)) AS age,
    coalesce(income, (SELECT median(income) FROM customer_features)) AS income
)
FROM customer_features
