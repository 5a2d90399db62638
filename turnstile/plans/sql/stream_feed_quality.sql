SELECT date_trunc('week', timezone('UTC', last_updated_utc))::DATE AS week_start, count(*) AS deliveries,
    count(*) FILTER (game_status = 'FullTime') AS finished,
    count(*) FILTER (game_status = 'FullTime' AND attendance IS NULL) AS missing_attendance,
    count(*) FILTER (game_status = 'FullTime' AND attendance < 2000) AS low_attendance,
    count(*) FILTER (stadium_id IS NULL) AS missing_venue, count(*) FILTER (kickoff IS NULL) AS bad_kickoff
FROM feed_deliveries
WHERE last_updated_utc IS NOT NULL
GROUP BY ALL
