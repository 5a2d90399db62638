SELECT weather_key, regexp_replace(weather_key, ',[^,]*$', '') AS place, match_date, count(*) AS games
FROM collect_matches ANTI JOIN load_weather_cache USING (weather_key)
WHERE weather_key IS NOT NULL AND match_date < DATE '2026-09-28'
GROUP BY ALL
