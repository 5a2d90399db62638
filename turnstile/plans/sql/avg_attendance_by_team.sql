SELECT home_team, club.conference, club.stadium_name, club.stadium_capacity, count(*) AS games_played,
    round(avg(attendance))::BIGINT AS avg_attendance,
    round(sum(filled) / (count(*) * 10)) / 10 AS avg_utilization_pct,
    round(avg(estimated_revenue))::BIGINT AS avg_estimated_revenue, round(max(attendance))::BIGINT AS max_attendance
FROM report_rows LEFT JOIN build_stadium_market AS club ON team_name = home_team
WHERE is_playoff = 0
GROUP BY ALL
