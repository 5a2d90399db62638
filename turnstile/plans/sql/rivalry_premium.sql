WITH hosts AS (
    SELECT home_team, count(*) FILTER (is_rivalry = 1) AS rivals,
        sum(attendance) FILTER (is_rivalry = 1) AS rival_crowd,
        count(*) FILTER (is_rivalry = 0) AS rest, sum(attendance) FILTER (is_rivalry = 0) AS rest_crowd
    FROM clean_matches
    WHERE is_playoff = 0
    GROUP BY home_team
)
SELECT home_team, rivals AS rivalry_games, round(rival_crowd / rivals)::BIGINT AS avg_rivalry_attendance,
    rest AS non_rivalry_games, round(rest_crowd / rest)::BIGINT AS avg_non_rivalry_attendance,
    round(1000 * rival_crowd * rest / (rest_crowd * rivals) - 1000) / 10 AS rivalry_lift_pct
FROM hosts
WHERE rivals > 0
