-- uses: accepted_profiles
WITH records AS (SELECT * FROM member_profile UNION ALL BY NAME SELECT * FROM accepted_profiles)
SELECT id, count(*) - count(line_id) AS stored, count(line_id) AS delivered,
       count(DISTINCT (gender, age, became_member_on, if(isnan(income), NULL, income))) AS versions
FROM records
GROUP BY id
HAVING count(*) > 1
