SELECT home_team, count(DISTINCT stadium_name) AS venues_used, count(*) AS games_played,
    round(avg(attendance))::BIGINT AS avg_attendance,
    round(sum(filled) / (count(*) * 10)) / 10 AS avg_utilization_pct,
    round(1000 * count(*) FILTER (filled >= 9800) / count(*)) / 10 AS near_sellout_pct
FROM report_rows
GROUP BY home_team
