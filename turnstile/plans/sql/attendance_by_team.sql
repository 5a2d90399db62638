SELECT home_team, count(*) AS games_played, min(season) AS first_season, max(season) AS last_season,
    round(avg(attendance))::BIGINT AS avg_attendance, round(max(attendance))::BIGINT AS max_attendance,
    round(avg(estimated_revenue))::BIGINT AS avg_estimated_revenue
FROM clean_matches
GROUP BY home_team
