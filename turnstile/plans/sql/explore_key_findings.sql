SELECT count(*) AS matches, min(season) AS first_season, max(season) AS last_season, avg(attendance) AS avg_attendance,
    median(attendance) AS median_attendance,
    (SELECT season FROM season_peak_and_recovery WHERE is_peak) AS peak_season,
    (SELECT home_team FROM team_profile ORDER BY avg_attendance DESC, home_team LIMIT 1) AS top_team,
    (SELECT home_team FROM team_profile ORDER BY avg_attendance, home_team LIMIT 1) AS bottom_team,
    (SELECT home_team FROM team_profile WHERE is_active ORDER BY avg_attendance, home_team LIMIT 1)
        AS bottom_active_team,
    (SELECT max(as_home) - min(as_home) FROM home_vs_away_draw) AS home_spread,
    (SELECT max(as_away) - min(as_away) FROM home_vs_away_draw) AS away_spread,
    (SELECT team FROM home_vs_away_draw ORDER BY as_away DESC, team LIMIT 1) AS best_road_team,
    (SELECT 100 * avg_attendance FROM playoff_vs_regular WHERE match_type = 'Playoff')
        / (SELECT avg_attendance FROM playoff_vs_regular WHERE match_type = 'Regular Season') - 100
        AS raw_playoff_premium_pct,
    100 * avg(attendance) FILTER (is_weekend = 1) / avg(attendance) FILTER (is_weekend = 0) - 100 AS weekend_pct,
    100 * avg(attendance) FILTER (is_playoff = 0 AND month IN (6, 7, 8))
        / avg(attendance) FILTER (is_playoff = 0 AND month IN (3, 4, 5)) - 100 AS summer_vs_spring_pct,
    (SELECT avg(playoff_premium_pct) FROM team_by_season) AS matched_playoff_premium_pct,
    (SELECT effect_pct FROM weather_band_effect WHERE band = '<40°F') AS cold_pct,
    (SELECT effect_pct FROM weather_band_effect WHERE band = '90°F+') AS hot_pct,
    (SELECT effect_pct FROM weather_band_effect WHERE band = 'rainy') AS rain_pct,
    (SELECT feature FROM feature_correlations WHERE position = 1) AS top_feature,
    (SELECT correlation FROM feature_correlations WHERE position = 1) AS top_correlation
FROM clean_matches
