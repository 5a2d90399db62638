-- The pre-match features, in the order that breaks ties between them.
SELECT feature, position::INTEGER AS position
FROM unnest([
    'season', 'matchweek', 'day_of_week', 'month', 'is_weekend', 'days_since_season_start', 'temperature_max',
    'precipitation_sum', 'windspeed_max', 'is_rainy', 'is_extreme_heat', 'is_cold', 'is_rivalry', 'is_playoff',
    'is_capacity_restricted', 'home_team_form', 'away_team_quality', 'days_since_last_home_match', 'stadium_capacity',
    'metro_population', 'avg_ticket_price_usd', 'home_team_enc', 'away_team_enc', 'away_team_draw',
        'is_alternate_venue',
    'conf_east', 'conf_west', 'tier_large', 'tier_medium', 'tier_small', 'stage_early', 'stage_late', 'stage_mid',
    'stage_playoff'
]) WITH ORDINALITY AS listed(feature, position)
