-- uses: clean_profiles, load_profile_lines
WITH changes AS (
    SELECT id AS person,
           CASE WHEN became_member_on BETWEEN 10000000 AND 99999999
                THEN try_strptime(became_member_on::VARCHAR, '%Y%m%d')::DATE END AS became_member_on,
           gender, nullif(age, 118) AS age, income
    FROM load_profile_lines
), differing AS (
    SELECT * FROM changes EXCEPT SELECT * FROM clean_profiles
)
SELECT *, if(person IN (SELECT person FROM clean_profiles), 'updated', 'inserted') AS change FROM differing
UNION ALL
SELECT *, 'unchanged' FROM clean_profiles ANTI JOIN differing USING (person)
