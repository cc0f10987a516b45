-- uses: audience_members
SELECT segments, count(*) AS customers,
       round_even(count(*) / sum(count(*)) OVER () * 100, 0)::INTEGER AS "percent",
       customers || ' (' || "percent" || '%)' AS caption,
       row_number() OVER (ORDER BY count(*), segments)::INTEGER AS "position"
FROM audience_members
GROUP BY segments
