SELECT weather_key, temperature_max, precipitation_sum, windspeed_max, CASE
    WHEN response_id IS NULL THEN 'kept'
    WHEN weather_key IN (SELECT weather_key FROM load_weather_cache) THEN 'updated'
    ELSE 'inserted'
END AS action
FROM stream_weather_cache SEMI JOIN collect_matches USING (weather_key)
