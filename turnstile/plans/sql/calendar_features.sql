SELECT match_id, (isodow(match_date) - 1)::INTEGER AS day_of_week, month(match_date)::INTEGER AS month,
    (isodow(match_date) >= 6)::INTEGER AS is_weekend,
    (match_date - min(match_date) OVER (PARTITION BY season))::INTEGER AS days_since_season_start,
    (season = 2021)::INTEGER AS is_capacity_restricted
FROM kept_matches
