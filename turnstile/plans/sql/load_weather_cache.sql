SELECT member.key AS weather_key, TRY_CAST(member.value ->> 'temperature_max' AS DOUBLE) AS temperature_max,
    TRY_CAST(member.value ->> 'precipitation_sum' AS DOUBLE) AS precipitation_sum,
    TRY_CAST(member.value ->> 'windspeed_max' AS DOUBLE) AS windspeed_max, shard_id
FROM weather_cache, LATERAL json_each(TRY_CAST(payload AS JSON)) AS member
WHERE json_type(TRY_CAST(payload AS JSON)) = 'OBJECT' AND member.type = 'OBJECT'
QUALIFY row_number() OVER (PARTITION BY member.key ORDER BY shard_id DESC, member.id DESC) = 1
