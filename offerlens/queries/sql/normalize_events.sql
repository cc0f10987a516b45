SELECT person, event, "time",
       coalesce(value."offer id", value.offer_id) AS id,
       CASE WHEN NOT isnan(value.amount) THEN value.amount END AS amount,
       CASE WHEN NOT isnan(value.reward) THEN value.reward END AS rewarded
FROM transcript
