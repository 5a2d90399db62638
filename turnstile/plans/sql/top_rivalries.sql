WITH hosts AS (
    SELECT home_team, count(*) AS hosted, sum(attendance) AS host_crowd FROM kept_matches GROUP BY home_team
)
SELECT home_team || ' vs ' || away_team AS matchup, home_team, away_team, count(*) AS games_played,
    round(avg(attendance))::BIGINT AS avg_attendance, round(max(attendance))::BIGINT AS max_attendance,
    round(1000 * sum(attendance) * hosted / (count(*) * host_crowd) - 1000) / 10 AS lift_vs_home_avg_pct,
    max(is_rivalry) AS is_rivalry
FROM clean_matches JOIN hosts USING (home_team)
GROUP BY home_team, away_team, hosted, host_crowd
HAVING count(*) >= 5
ORDER BY avg(attendance) DESC, home_team, away_team
LIMIT 10
