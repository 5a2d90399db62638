SELECT match_id, home_team, coalesce(sum(points) OVER last_five, 0)::DOUBLE AS home_team_form
FROM (
    SELECT *, CASE sign(coalesce(home_goals, 0) - coalesce(away_goals, 0)) WHEN 1 THEN 3 WHEN 0
        THEN 1 ELSE 0 END AS points
    FROM kept_matches
)
WINDOW last_five AS (PARTITION BY home_team ORDER BY match_date, match_id ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
