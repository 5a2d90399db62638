WITH hosted AS (
    SELECT *, avg(attendance) OVER (
        PARTITION BY home_team ORDER BY match_date, match_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS host_prior_avg
    FROM kept_matches
), rated AS (
    SELECT *, CASE WHEN host_prior_avg IS NOT NULL THEN least(attendance / host_prior_avg, 4) END AS crowd_ratio
    FROM hosted
)
SELECT match_id, host_prior_avg, crowd_ratio,
    CASE WHEN count(crowd_ratio) OVER last_ten >= 3 THEN round_even(avg(crowd_ratio) OVER last_ten * 10000, 0) / 10000
        ELSE 1 END AS away_team_draw
FROM rated
WINDOW last_ten AS (
    PARTITION BY away_team ORDER BY match_date, home_team, match_id ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING
)
