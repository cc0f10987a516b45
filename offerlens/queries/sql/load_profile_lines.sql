-- uses: accepted_profiles
SELECT * FROM accepted_profiles QUALIFY line_id = max(line_id) OVER (PARTITION BY id)
