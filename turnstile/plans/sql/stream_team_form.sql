WITH played AS (
    SELECT home_team_id, kickoff,
        CASE sign(coalesce(home_score, 0) - coalesce(away_score, 0)) WHEN 1 THEN 3 WHEN 0 THEN 1 ELSE 0 END AS points,
        row_number() OVER (PARTITION BY home_team_id ORDER BY kickoff DESC, game_id DESC) AS back
    FROM newest_deliveries
    WHERE game_status = 'FullTime' AND kickoff IS NOT NULL
)
SELECT home_team_id, count(*) AS games_played, timezone('UTC', max(kickoff)) AS last_kickoff,
    (sum(points) FILTER (back <= 5))::INTEGER AS current_form
FROM played
GROUP BY home_team_id
