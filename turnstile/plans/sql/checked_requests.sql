SELECT DISTINCT *, CASE
    WHEN home_team IS NULL OR away_team IS NULL OR home_team = '' OR away_team = '' THEN 'missing_team'
    WHEN home_team = away_team THEN 'same_team'
    WHEN match_month BETWEEN 1 AND 12 AND day_of_week BETWEEN 0 AND 6 AND is_playoff IN (0, 1) AND NOT isnan(temp_f)
        THEN 'ok'
    ELSE 'bad_input'
END AS status
FROM forecast_requests
