WITH hosts AS (
    SELECT home_team, count(*) AS home_matches, avg(attendance) AS avg_attendance,
        100 * avg(attendance_pct) AS avg_utilization_pct, max(attendance) AS record_attendance,
        first(away_team ORDER BY attendance DESC, season, match_date, match_id) AS record_opponent,
        first(match_date ORDER BY attendance DESC, season, match_date, match_id) AS record_date,
        max(season) AS latest_season
    FROM clean_matches
    GROUP BY home_team
)
SELECT hosts.*, latest_season = max(latest_season) OVER () AS is_active, capacity AS current_capacity
FROM hosts JOIN usual_capacities AS usual ON usual.home_team = hosts.home_team AND season = latest_season
