-- uses: normalize_events
WITH dated AS (
    SELECT *, floor("time" / 24)::INTEGER AS own_day FROM normalize_events WHERE person IN (SELECT id FROM member_profile)
), weeks AS (
    SELECT "day", coalesce(bool_or(event = 'offer received' AND own_day = "day"), false) AS sent,
           coalesce(sum(amount::DECIMAL(18, 2)), 0)::DOUBLE AS spent,
           coalesce(sum(rewarded::DECIMAL(18, 2)), 0)::DOUBLE AS paid
    FROM (SELECT id AS member, unnest((SELECT list(DISTINCT own_day) FROM dated WHERE event = 'offer received')) AS "day"
          FROM member_profile)
    LEFT JOIN dated ON person = member AND own_day BETWEEN "day" AND "day" + 6
    GROUP BY "day", member
), compared AS (
    SELECT "day", count(*) FILTER (sent) AS recipients, count(*) FILTER (NOT sent) AS controls,
           avg(spent) FILTER (sent) AS recipient_spend, avg(spent) FILTER (NOT sent) AS control_spend,
           avg(paid) FILTER (sent) - avg(paid) FILTER (NOT sent) AS extra_reward,
           1.96 * sqrt(var_samp(spent) FILTER (sent) / recipients + var_samp(spent) FILTER (NOT sent) / controls) AS margin
    FROM weeks
    GROUP BY "day"
)
SELECT "day", recipients, controls, recipient_spend, control_spend, recipient_spend - control_spend AS uplift,
       uplift - margin AS ci_low, uplift + margin AS ci_high, extra_reward, (uplift - extra_reward) * recipients AS net_gain
FROM compared
