-- uses: clean_profiles
SELECT (SELECT count(*) FROM transcript) AS events,
       (SELECT count(DISTINCT person) FROM transcript) AS people,
       count(*) AS profiles,
       (SELECT max("time") / 24 FROM transcript) AS experiment_days,
       min(became_member_on) AS earliest_member,
       max(became_member_on) AS latest_member,
       year(earliest_member)::INTEGER AS earliest_year,
       year(latest_member)::INTEGER AS latest_year
FROM clean_profiles
