SELECT match_id,
    EXISTS (
        FROM rivalries
        WHERE least(team_a, team_b) = least(home_team, away_team)
            AND greatest(team_a, team_b) = greatest(home_team, away_team)
    )::INTEGER AS is_rivalry,
    CASE WHEN is_playoff = 1 THEN 'Playoff' WHEN matchweek IS NULL THEN 'Mid' WHEN matchweek <= 5 THEN 'Early'
        WHEN matchweek <= 25 THEN 'Mid' ELSE 'Late' END AS season_stage,
    people AS metro_population,
    CASE WHEN people >= 5000000 THEN 'Large' WHEN people >= 1000000 OR people = 0 THEN 'Medium' ELSE 'Small'
    END AS market_size_tier
FROM (SELECT *, coalesce(metro_population, 1000000) AS people FROM kept_matches)
