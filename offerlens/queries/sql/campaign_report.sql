-- uses: recorded_vs_corrected, offer_funnel, customer_funnel, campaign_financials
SELECT 'events' AS section, event AS item, measure, value::DOUBLE AS value
FROM recorded_vs_corrected UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (event))))
UNION ALL
SELECT 'offers', offer_type, measure, value
FROM offer_funnel UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (offer_type))))
UNION ALL
SELECT 'customers', 'all', measure, value
FROM customer_funnel UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(*)))
UNION ALL
SELECT 'money', 'all', measure, value
FROM campaign_financials UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(*)))
