WITH competing AS (
    SELECT *
    FROM (SELECT home_team, away_team, count(*) AS visits, avg(attendance) AS avg_attendance FROM kept_matches
        GROUP BY ALL)
    QUALIFY visits >= 3 OR count(*) FILTER (visits >= 3) OVER (PARTITION BY home_team) < 5
)
SELECT home_team, (row_number() OVER (PARTITION BY home_team ORDER BY avg_attendance DESC, away_team))::INTEGER
    AS position,
    away_team, visits, avg_attendance
FROM competing
QUALIFY position <= 5
