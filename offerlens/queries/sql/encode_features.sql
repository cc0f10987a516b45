-- uses: impute_customers
WITH categories AS (
    SELECT person, attribute, level
    FROM impute_customers
    UNPIVOT INCLUDE NULLS (level FOR attribute IN (gender, became_member_on))
)
SELECT person, feature, coalesce(value, 0) AS value
FROM (SELECT person, COLUMNS(* EXCLUDE (person, gender, became_member_on))::DOUBLE FROM impute_customers)
UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (person))))
UNION ALL
SELECT person, attribute || '_' || known.level, if(own.level = known.level, 1, 0)
FROM categories own
JOIN (SELECT DISTINCT attribute, level FROM categories WHERE level IS NOT NULL) known USING (attribute)
