SELECT match_id, avg(attendance) OVER host_season AS host_season_avg,
    attendance / avg(attendance) OVER host_season - 1 AS rel_attendance
FROM kept_matches
WINDOW host_season AS (PARTITION BY home_team, season)
