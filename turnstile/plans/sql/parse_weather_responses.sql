WITH answers AS (
    SELECT *, TRY_CAST(payload AS JSON) -> 'daily' AS daily FROM weather_responses WHERE http_status = 200
), readings AS (
    SELECT response_id, generate_subscripts(daily ->> '$.time[*]', 1) AS position,
        printf('%.3f,%.3f,', latitude, longitude) || unnest(daily ->> '$.time[*]') AS weather_key,
        TRY_CAST(unnest(daily ->> '$.temperature_2m_max[*]') AS DOUBLE) AS temperature_max,
        TRY_CAST(unnest(daily ->> '$.precipitation_sum[*]') AS DOUBLE) AS rain,
        TRY_CAST(unnest(daily ->> '$.wind_speed_10m_max[*]') AS DOUBLE) AS wind
    FROM answers
)
SELECT weather_key, temperature_max, coalesce(rain, 0) AS precipitation_sum, coalesce(wind, 0) AS windspeed_max,
    response_id
FROM readings
WHERE weather_key IS NOT NULL AND temperature_max IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY weather_key ORDER BY response_id DESC, position DESC) = 1
