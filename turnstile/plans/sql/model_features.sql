SELECT match_id, season, match_date, home_team, away_team, attendance, attendance_pct, estimated_revenue, matchweek,
    is_playoff, is_rivalry, is_capacity_restricted, season_stage, day_of_week, month, is_weekend,
        days_since_season_start,
    temperature_max, precipitation_sum, windspeed_max, is_rainy, is_extreme_heat, is_cold, home_team_form,
    away_team_quality, days_since_last_home_match, home_team_enc, away_team_enc, away_team_draw, is_alternate_venue,
    stadium_capacity, metro_population, avg_ticket_price_usd, conference, market_size_tier
FROM clean_matches
