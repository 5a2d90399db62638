SELECT match_id, away_team, season,
    coalesce(avg((coalesce(away_goals, 0) > coalesce(home_goals, 0))::DOUBLE) OVER earlier, 0.5) AS away_team_quality
FROM kept_matches
WINDOW earlier AS (
    PARTITION BY away_team, season ORDER BY match_date, match_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
