SELECT season, count(*) AS games_played, round(avg(attendance))::BIGINT AS avg_attendance,
    round(sum(filled) / (count(*) * 10)) / 10 AS avg_utilization_pct,
    (season = 2021)::INTEGER AS is_restricted_season,
    round(1000 * sum(attendance) * lag(count(*)) OVER seasons
        / (count(*) * lag(sum(attendance)) OVER seasons) - 1000) / 10 AS yoy_change_pct
FROM report_rows
WHERE is_playoff = 0
GROUP BY season
WINDOW seasons AS (ORDER BY season)
