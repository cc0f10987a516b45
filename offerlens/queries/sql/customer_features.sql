-- uses: customer_rollup
SELECT * REPLACE (year(became_member_on)::VARCHAR AS became_member_on),
       coalesce(round_even(total_amount / nullif(transactions_num, 0) * 100, 0) / 100, 0) AS avg_order_size,
       coalesce(round_even(total_rewarded / nullif(offers_completed, 0) * 100, 0) / 100, 0) AS avg_reward_size,
       coalesce(round_even(total_bogo / nullif(bogo_completed, 0) * 100, 0) / 100, 0) AS avg_bogo_size,
       coalesce(round_even(total_discount / nullif(discount_completed, 0) * 100, 0) / 100, 0) AS avg_discount_size,
       coalesce(round_even(offers_viewed / nullif(offers_received, 0) * 100 * 100, 0) / 100, 0) AS offers_rr,
       coalesce(round_even(offers_completed / nullif(offers_viewed, 0) * 100 * 100, 0) / 100, 0) AS offers_cvr,
       coalesce(round_even(bogo_viewed / nullif(bogo_received, 0) * 100 * 100, 0) / 100, 0) AS bogo_rr,
       coalesce(round_even(bogo_completed / nullif(bogo_viewed, 0) * 100 * 100, 0) / 100, 0) AS bogo_cvr,
       coalesce(round_even(discount_viewed / nullif(discount_received, 0) * 100 * 100, 0) / 100, 0) AS discount_rr,
       coalesce(round_even(discount_completed / nullif(discount_viewed, 0) * 100 * 100, 0) / 100, 0) AS discount_cvr,
       coalesce(round_even(informational_viewed / nullif(informational_received, 0) * 100 * 100, 0) / 100, 0)
           AS informational_rr
FROM customer_rollup
