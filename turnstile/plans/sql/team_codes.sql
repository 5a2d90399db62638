SELECT home_team AS team, (row_number() OVER (ORDER BY home_team) - 1)::INTEGER AS code FROM kept_matches
GROUP BY home_team
