-- uses: normalize_events, customer_features
WITH cells AS (
    SELECT 'portfolio' AS dataset, * FROM (SELECT COLUMNS(*) IS NULL FROM portfolio)
    UNPIVOT (is_null FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'events', * FROM (SELECT COLUMNS(*) IS NULL FROM normalize_events)
    UNPIVOT (is_null FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'customers', * FROM (SELECT COLUMNS(*) IS NULL FROM customer_features)
    UNPIVOT (is_null FOR column_name IN (COLUMNS(*)))
)
SELECT dataset, column_name, count(*) FILTER (NOT is_null) AS present, count(*) FILTER (is_null) AS missing
FROM cells
GROUP BY dataset, column_name
