SELECT 'kpi' AS panel, unnest(['matches', 'seasons', 'avg_attendance', 'capacity_filled_pct']) AS label,
    unnest([count(*), count(DISTINCT season), round(avg(attendance)), round(sum(filled) / (count(*) * 10)) / 10])
        AS figure
FROM report_rows
UNION ALL SELECT 'season', season::VARCHAR, avg_attendance FROM attendance_by_season
UNION ALL SELECT 'month', month::VARCHAR, avg_attendance FROM attendance_by_month
UNION ALL (
    SELECT 'top_team', home_team, avg_attendance FROM attendance_by_team ORDER BY avg_attendance DESC,
        home_team LIMIT 10
)
