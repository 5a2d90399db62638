SELECT * FROM parse_weather_responses
UNION ALL
SELECT * REPLACE (NULL AS shard_id) FROM load_weather_cache ANTI JOIN parse_weather_responses USING (weather_key)
