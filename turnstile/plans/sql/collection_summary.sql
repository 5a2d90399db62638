SELECT count(*) AS total_rows, min(year(match_date))::INTEGER AS first_year,
    max(year(match_date))::INTEGER AS last_year,
    count(attendance) AS with_attendance, count(venue_name) AS venue_matched,
        count(DISTINCT venue_name) AS distinct_venues,
    (SELECT count(*) FROM feed_deliveries WHERE stadium_id IS NULL) AS without_stadium_id,
    count(*) FILTER (weather_source = 'open_meteo') AS with_weather,
    count(*) FILTER (weather_source = 'missing') AS without_weather,
    with_weather / nullif(total_rows, 0) AS weather_share, 2 * with_weather >= total_rows AS weather_gate_passed
FROM collect_matches JOIN attach_match_venues ON feed_seq = row_id
