-- uses: clean_profiles
SELECT count(*) AS customers,
       count(*) - count(gender) AS gender_missing,
       count(*) - count(age) AS age_missing,
       count(*) - count(income) AS income_missing,
       count(*) FILTER (gender IS NULL AND age IS NULL AND income IS NULL) AS all_missing,
       gender_missing / nullif(customers, 0) * 100 AS gender_missing_pct,
       all_missing = gender_missing AS passed
FROM clean_profiles
