WITH RECURSIVE needed AS (
    SELECT DISTINCT regexp_replace(weather_key, ',[^,]*$', '') AS place, match_date
    FROM collect_matches ANTI JOIN load_weather_cache USING (weather_key)
    WHERE weather_key IS NOT NULL AND match_date < DATE '2026-09-28'
), starts AS (
    SELECT place, min(match_date) AS start_date FROM needed GROUP BY place
    UNION ALL
    SELECT place, min(match_date) FROM starts JOIN needed USING (place) WHERE match_date >= start_date + 14
    GROUP BY place
)
SELECT place, start_date, max(match_date) AS end_date, count(*)::INTEGER AS needed_days
FROM starts JOIN needed USING (place)
WHERE match_date BETWEEN start_date AND start_date + 13
GROUP BY place, start_date
