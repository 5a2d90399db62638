WITH wanted AS (
    SELECT *, match_month AS month, (temp_f - 32) * 5 / 9 AS degrees,
        EXISTS (FROM rivalries WHERE list_sort([team_a, team_b]) = list_sort([home_team, away_team])) AS rivals,
        unnest((SELECT list(feature) FROM candidate_features)) AS feature
    FROM checked_requests
    WHERE status = 'ok'
)
SELECT request_id, feature, coalesce(CASE feature
    WHEN 'season' THEN (SELECT max(season) FROM kept_matches)
    WHEN 'month' THEN month
    WHEN 'day_of_week' THEN day_of_week
    WHEN 'is_playoff' THEN is_playoff
    WHEN 'is_weekend' THEN (day_of_week IN (5, 6))::INTEGER
    WHEN 'is_capacity_restricted' THEN 0
    WHEN 'is_alternate_venue' THEN 0
    WHEN 'temperature_max' THEN degrees
    WHEN 'is_cold' THEN (degrees < 4)::INTEGER
    WHEN 'is_extreme_heat' THEN (degrees > 35)::INTEGER
    WHEN 'is_rivalry' THEN rivals::INTEGER
    WHEN 'away_team_quality' THEN coalesce(median_quality, default_value)
    WHEN 'away_team_draw' THEN coalesce(latest_draw, 1)
    WHEN 'away_team_enc' THEN coalesce(team_enc, code, -1)
    WHEN 'matchweek' THEN matchweek
    WHEN 'days_since_season_start' THEN days_since_season_start
    WHEN 'stage_playoff' THEN is_playoff
    WHEN 'stage_early' THEN (is_playoff = 0 AND matchweek <= 5)::INTEGER
    WHEN 'stage_mid' THEN (is_playoff = 0 AND matchweek > 5 AND matchweek <= 25)::INTEGER
    WHEN 'stage_late' THEN (is_playoff = 0 AND matchweek > 25)::INTEGER
    ELSE default_value
END, 0) AS feature_value
FROM wanted
LEFT JOIN team_feature_defaults USING (home_team, feature)
LEFT JOIN away_profile USING (away_team)
LEFT JOIN month_profile USING (month, is_playoff)
LEFT JOIN team_codes ON team = away_team
