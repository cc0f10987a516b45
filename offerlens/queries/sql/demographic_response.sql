-- uses: customer_features
WITH members AS (
    SELECT *, coalesce(gender, 'unknown') AS g,
           coalesce((floor(age / 10)::BIGINT * 10)::VARCHAR, 'unknown') AS d,
           coalesce(became_member_on, 'unknown') AS y
    FROM customer_features
)
SELECT coalesce(g, 'all') AS gender, coalesce(d, 'all') AS age_decade, coalesce(y, 'all') AS member_year,
       count(*) AS customers,
       sum(offers_received)::BIGINT AS received,
       sum(offers_viewed)::BIGINT AS viewed,
       sum(offers_completed)::BIGINT AS completed,
       sum(total_amount::DECIMAL(18, 2))::DOUBLE AS revenue,
       coalesce(viewed / nullif(received, 0) * 100, 0) AS response_rate,
       coalesce(completed / nullif(viewed, 0) * 100, 0) AS conversion_rate
FROM members
GROUP BY CUBE (g, d, y)
HAVING count(*) > 0
