WITH located AS (
    SELECT feed_seq AS row_id, game.* EXCLUDE (feed_seq, stage), team_abbreviation, conference, debut_season,
        avg_ticket_price_usd, metro_population, coalesce(venue_name, stadium_name) AS stadium_name,
        coalesce(venue_capacity, stadium_capacity) AS stadium_capacity,
        coalesce(venue_lat, latitude) AS home_lat, coalesce(venue_lon, longitude) AS home_lon,
        if(venue_capacity IS NULL, 'club_home_venue', 'match_venue') AS capacity_source,
        printf('%.3f,%.3f,', home_lat, home_lon) || match_date AS weather_key
    FROM conform_games AS game
    JOIN attach_match_venues USING (feed_seq)
    LEFT JOIN build_stadium_market ON team_name = game.home_team
)
SELECT located.*, temperature_max, precipitation_sum, windspeed_max,
    if(known.weather_key IS NULL, 'missing', 'open_meteo') AS weather_source
FROM located LEFT JOIN stream_weather_cache AS known ON known.weather_key = located.weather_key
