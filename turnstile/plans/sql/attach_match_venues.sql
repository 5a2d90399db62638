WITH games AS (
    SELECT feed_seq, home_team, season, stadium_id AS given FROM conform_games JOIN feed_deliveries USING (feed_seq)
), habits AS (
    SELECT home_team, season, given AS usual
    FROM games
    WHERE given IS NOT NULL
    GROUP BY home_team, season, given
    QUALIFY row_number() OVER (PARTITION BY home_team, season ORDER BY count(*) DESC, given) = 1
)
SELECT feed_seq, home_team, season, coalesce(given, usual) AS stadium_id,
    (given IS NULL AND usual IS NOT NULL)::INTEGER AS is_assumed, venue_name, venue_capacity, venue_lat, venue_lon
FROM games
LEFT JOIN habits USING (home_team, season)
LEFT JOIN conform_venues AS venue ON venue.stadium_id = coalesce(given, usual)
