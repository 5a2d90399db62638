SELECT away_team, median(away_team_quality) AS median_quality,
    last(away_team_draw ORDER BY match_date, home_team, match_id) AS latest_draw, any_value(away_team_enc) AS team_enc
FROM clean_matches
GROUP BY away_team
