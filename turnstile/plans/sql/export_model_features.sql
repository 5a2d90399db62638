SELECT match_id, season, match_date, home_team, away_team, attendance, attendance_pct, estimated_revenue, matchweek,
    day_of_week, month, is_weekend, days_since_season_start, temperature_max, precipitation_sum, windspeed_max,
        is_rainy,
    is_extreme_heat, is_cold, is_rivalry, is_playoff, is_capacity_restricted, home_team_form, away_team_quality,
    days_since_last_home_match, stadium_capacity, metro_population, avg_ticket_price_usd, home_team_enc, away_team_enc,
    away_team_draw, is_alternate_venue, goal_diff,
    coalesce(conference = 'East', false)::INTEGER AS conf_east,
        coalesce(conference = 'West', false)::INTEGER AS conf_west,
    (market_size_tier = 'Large')::INTEGER AS tier_large, (market_size_tier = 'Medium')::INTEGER AS tier_medium,
    (market_size_tier = 'Small')::INTEGER AS tier_small, (season_stage = 'Early')::INTEGER AS stage_early,
    (season_stage = 'Late')::INTEGER AS stage_late, (season_stage = 'Mid')::INTEGER AS stage_mid,
    (season_stage = 'Playoff')::INTEGER AS stage_playoff
FROM clean_matches
