SELECT away_team, count(*) AS matches, 100 * avg(rel_attendance) AS lift_pct
FROM kept_matches JOIN relative_attendance USING (match_id)
WHERE match_date >= DATE '2023-08-01'
GROUP BY away_team
