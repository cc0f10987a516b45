-- uses: normalize_events
WITH logged AS (
    SELECT *, event IN ('offer received', 'offer viewed', 'offer completed') AS about_offer FROM normalize_events
), faults AS (
    SELECT person,
           row_number() OVER (PARTITION BY person, event, "time", id, amount, rewarded) > 1 AS repeated,
           NOT about_offer AND event != 'transaction' AS unknown_event,
           person NOT IN (SELECT id FROM member_profile) AS no_profile,
           about_offer AND id IS NULL AS missing_offer_id,
           about_offer AND id IS NOT NULL AND offer_type IS NULL AS unknown_offer,
           event = 'transaction' AND amount IS NULL AS missing_amount,
           event = 'transaction' AND amount < 0 AS negative_amount,
           event = 'offer completed' AND offer_type IS NOT NULL AND rewarded IS DISTINCT FROM reward AS reward_mismatch
    FROM logged
    LEFT JOIN portfolio USING (id)
)
SELECT issue, count(*) FILTER (affected) AS events, count(DISTINCT person) FILTER (affected) AS people
FROM faults
UNPIVOT INCLUDE NULLS (affected FOR issue IN (COLUMNS(* EXCLUDE (person))))
GROUP BY issue
