SELECT match_id, home_team, season,
    coalesce(match_date - lag(match_date) OVER earlier, 14)::DOUBLE AS days_since_last_home_match
FROM kept_matches
WINDOW earlier AS (PARTITION BY home_team, season ORDER BY match_date, match_id)
