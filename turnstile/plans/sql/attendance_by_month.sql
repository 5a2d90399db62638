SELECT month, count(*) AS games_played, round(avg(attendance))::BIGINT AS avg_attendance,
    round(sum(filled) / (count(*) * 10)) / 10 AS avg_utilization_pct
FROM report_rows
GROUP BY month
