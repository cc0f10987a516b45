-- uses: person_totals
SELECT person, person IN (SELECT id FROM member_profile) AS has_profile, * EXCLUDE (person) FROM person_totals
