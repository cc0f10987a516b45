-- uses: customer_rollup, normalize_events
WITH totals AS (
    SELECT coalesce(sum(total_amount::DECIMAL(18, 2)), 0)::DOUBLE AS revenue,
           coalesce(sum(transactions_num), 0)::BIGINT AS transactions,
           coalesce(sum(total_rewarded), 0) AS true_cost,
           (SELECT coalesce(sum(rewarded::DECIMAL(18, 2)), 0)::DOUBLE FROM normalize_events) AS actual_cost
    FROM customer_rollup
)
SELECT *,
       revenue / nullif(transactions, 0) AS average_order_size,
       true_cost / nullif(transactions, 0) AS true_cost_per_acquisition,
       actual_cost / nullif(transactions, 0) AS actual_cost_per_acquisition,
       average_order_size - true_cost_per_acquisition AS true_revenue_per_order,
       average_order_size - actual_cost_per_acquisition AS actual_revenue_per_order,
       (revenue - true_cost) / nullif(true_cost, 0) * 100 AS true_roi,
       (revenue - actual_cost) / nullif(actual_cost, 0) * 100 AS actual_roi
FROM totals
