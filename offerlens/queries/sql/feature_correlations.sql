-- uses: customer_features
WITH cells AS (
    SELECT person, feature, value
    FROM customer_features
    UNPIVOT INCLUDE NULLS (value FOR feature IN (
        age, income, total_amount, avg_order_size, transactions_num, offers_cvr, bogo_cvr, discount_cvr
    ))
), pairs AS (
    SELECT a.feature AS x, b.feature AS y, a.value + 0 * b.value AS u, b.value + 0 * a.value AS v
    FROM cells a
    JOIN cells b USING (person)
)
SELECT x, y, count(u) AS n, if(min(u) < max(u) AND min(v) < max(v), corr(u, v), NULL) AS r
FROM pairs
GROUP BY x, y
