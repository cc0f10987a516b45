-- uses: audience_members, person_totals, customer_misattribution
SELECT segments, count(*) AS customers,
       sum(a.transactions_num)::BIGINT AS transactions,
       sum(a.total_amount::DECIMAL(18, 2))::DOUBLE AS revenue,
       sum(total_rewarded) AS true_cost,
       coalesce(sum(t.reward_recorded::DECIMAL(18, 2)), 0)::DOUBLE AS actual_cost,
       coalesce(sum(m.reward_wasted), 0) AS reward_wasted,
       revenue / nullif(transactions, 0) AS average_order_size,
       (revenue - true_cost) / nullif(true_cost, 0) * 100 AS true_roi,
       (revenue - actual_cost) / nullif(actual_cost, 0) * 100 AS actual_roi
FROM audience_members a
LEFT JOIN person_totals t USING (person)
LEFT JOIN customer_misattribution m USING (person)
GROUP BY segments
