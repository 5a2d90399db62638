SELECT match_id, feed_seq, last_updated_utc, season, match_date, home_team, away_team, home_goals, away_goals,
    game.attendance, is_playoff
FROM conform_games AS game JOIN newest_deliveries USING (feed_seq)
