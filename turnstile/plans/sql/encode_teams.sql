SELECT match_id, host.code AS home_team_enc, coalesce(visitor.code, -1) AS away_team_enc
FROM kept_matches
JOIN team_codes AS host ON host.team = home_team
LEFT JOIN team_codes AS visitor ON visitor.team = away_team
