SELECT is_rivalry, count(*) AS matches, 100 * avg(rel_attendance) AS lift_pct
FROM fixture_context JOIN relative_attendance USING (match_id)
GROUP BY is_rivalry
