SELECT dayname(match_date) AS day_name, day_of_week, count(*) AS sample_count,
    round(avg(attendance))::BIGINT AS avg_attendance,
    round(sum(filled) / (count(*) * 10)) / 10 AS avg_utilization_pct
FROM report_rows
WHERE is_playoff = 0
GROUP BY ALL
