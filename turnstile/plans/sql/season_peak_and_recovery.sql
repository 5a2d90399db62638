SELECT season, count(*) AS matches, avg(attendance) AS avg_attendance,
    row_number() OVER (ORDER BY avg(attendance) DESC, season) = 1 AS is_peak,
    season = max(season) OVER () AND month(max(match_date)) < 10 AS is_in_progress,
    avg(attendance) / (SELECT avg(attendance) FROM kept_matches WHERE season = 2019) AS recovery_ratio
FROM kept_matches
GROUP BY season
