SELECT *, 100 * (playoff_avg / regular_avg - 1) AS playoff_premium_pct
FROM (
    SELECT home_team, season, count(*) AS home_matches, avg(attendance) AS avg_attendance,
        avg(attendance) FILTER (is_playoff = 0) AS regular_avg, avg(attendance) FILTER (is_playoff = 1) AS playoff_avg
    FROM kept_matches
    GROUP BY home_team, season
)
