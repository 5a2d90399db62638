SELECT season, count(*) AS games_played, count(DISTINCT home_team) AS teams,
    round(avg(attendance))::BIGINT AS avg_attendance, round(sum(attendance))::BIGINT AS total_attendance,
    (season = 2021)::INTEGER AS is_restricted_season
FROM kept_matches
GROUP BY season
