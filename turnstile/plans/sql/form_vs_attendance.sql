SELECT CASE
        WHEN home_team_form BETWEEN 0 AND 3 THEN '0-3 pts (Poor)'
        WHEN home_team_form BETWEEN 4 AND 6 THEN '4-6 pts (Average)'
        WHEN home_team_form BETWEEN 7 AND 9 THEN '7-9 pts (Good)'
        WHEN home_team_form BETWEEN 10 AND 15 THEN '10-15 pts (Excellent)'
    END AS form_bin,
    count(*) AS sample_count, round(avg(attendance))::BIGINT AS avg_attendance,
    round(sum(filled) / (count(*) * 10)) / 10 AS avg_utilization_pct
FROM report_rows
WHERE is_playoff = 0
GROUP BY ALL
