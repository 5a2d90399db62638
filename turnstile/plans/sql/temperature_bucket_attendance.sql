SELECT CASE
        WHEN temperature_max < 10 THEN '1. Cold (<10C / <50F)'
        WHEN temperature_max < 20 THEN '2. Mild (10-20C / 50-68F)'
        WHEN temperature_max < 30 THEN '3. Warm (20-30C / 68-86F)'
        ELSE '4. Hot (>=30C / >=86F)'
    END AS temperature_bucket,
    count(*) AS games_played, round(avg(attendance))::BIGINT AS avg_attendance,
    round(sum(filled) / (count(*) * 10)) / 10 AS avg_utilization_pct
FROM report_rows
GROUP BY ALL
