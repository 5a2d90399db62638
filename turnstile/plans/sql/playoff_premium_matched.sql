SELECT count(*) AS team_seasons_with_playoff_home_game, sum(playoffs)::BIGINT AS playoff_games,
    round(avg(regular_avg))::BIGINT AS avg_regular_season_attendance,
    round(avg(playoff_avg))::BIGINT AS avg_playoff_attendance,
    round(avg(playoff_premium_pct), 1) AS avg_playoff_premium_pct
FROM team_by_season
JOIN (
    SELECT home_team, season, count(*) AS playoffs FROM kept_matches WHERE is_playoff = 1 GROUP BY ALL
) USING (home_team, season)
WHERE regular_avg IS NOT NULL
