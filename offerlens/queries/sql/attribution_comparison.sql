-- uses: attribute_offers, latest_receipt_attribution
WITH sends AS (
    SELECT true AS nth, id, viewed_on_time = 1 AS seen, completed_after_viewing = 1 AS earned FROM attribute_offers
    UNION ALL
    SELECT false, id, viewed_on_time = 1, completed_after_viewing = 1 FROM latest_receipt_attribution
)
SELECT offer_type,
       count(*) FILTER (nth) AS nth_received,
       count(*) FILTER (NOT nth) AS latest_received,
       count(*) FILTER (nth AND seen) AS nth_viewed,
       count(*) FILTER (NOT nth AND seen) AS latest_viewed,
       count(*) FILTER (nth AND earned) AS nth_completed,
       count(*) FILTER (NOT nth AND earned) AS latest_completed,
       coalesce(nth_completed / nullif(nth_viewed, 0) * 100, 0) AS nth_conversion_rate,
       coalesce(latest_completed / nullif(latest_viewed, 0) * 100, 0) AS latest_conversion_rate,
       coalesce(sum(reward) FILTER (nth AND earned), 0)::DOUBLE AS nth_reward,
       coalesce(sum(reward) FILTER (NOT nth AND earned), 0)::DOUBLE AS latest_reward,
       latest_completed - nth_completed AS completed_difference,
       latest_reward - nth_reward AS reward_difference
FROM sends JOIN portfolio USING (id)
GROUP BY offer_type
