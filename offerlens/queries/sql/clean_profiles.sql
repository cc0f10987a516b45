SELECT id AS person,
       CASE WHEN became_member_on BETWEEN 10000000 AND 99999999
            THEN try_strptime(became_member_on::VARCHAR, '%Y%m%d')::DATE END AS became_member_on,
       gender,
       nullif(age, 118) AS age,
       CASE WHEN NOT isnan(income) THEN income END AS income
FROM member_profile
