-- uses: clean_profiles, impute_customers
SELECT person, 'age' AS column_name, filled.age::VARCHAR AS stand_in
FROM clean_profiles given JOIN impute_customers filled USING (person) WHERE given.age IS NULL
UNION ALL
SELECT person, 'income', filled.income::VARCHAR
FROM clean_profiles given JOIN impute_customers filled USING (person) WHERE given.income IS NULL
UNION ALL
SELECT person, 'gender', filled.gender
FROM clean_profiles given JOIN impute_customers filled USING (person) WHERE given.gender IS NULL
