WITH regular AS (
    SELECT rel_attendance, is_rainy, temperature_max * 9 / 5 + 32 AS degrees
    FROM clean_matches JOIN relative_attendance USING (match_id)
    WHERE is_playoff = 0
)
SELECT 'temperature' AS factor,
    CASE WHEN degrees < 40 THEN '<40°F' WHEN degrees >= 90
        THEN '90°F+' ELSE floor(degrees / 10)::INTEGER || '0s' END AS band,
    count(*) AS matches, 100 * avg(rel_attendance) AS effect_pct
FROM regular
WHERE degrees >= -60 AND degrees < 160
GROUP BY ALL
UNION ALL
SELECT 'rain', if(is_rainy = 1, 'rainy', 'dry'), count(*), 100 * avg(rel_attendance) FROM regular GROUP BY is_rainy
