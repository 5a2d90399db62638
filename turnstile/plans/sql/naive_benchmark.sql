WITH labelled AS (
    SELECT home_team, attendance, split FROM kept_matches JOIN time_split USING (match_id)
), forecasts AS (
    SELECT attendance, host_mean,
        attendance - coalesce(host_mean, (SELECT avg(attendance) FROM labelled WHERE split = 'train')) AS miss
    FROM labelled
    LEFT JOIN (SELECT home_team, avg(attendance) AS host_mean FROM labelled WHERE split = 'train' GROUP BY ALL)
        USING (home_team)
    WHERE split = 'test'
)
SELECT (SELECT max(test_season) FROM time_split) AS test_season,
    (SELECT count(*) FROM labelled WHERE split = 'train') AS n_train, count(*) AS n_test,
    count(*) FILTER (host_mean IS NULL) AS unseen_host_matches, avg(abs(miss)) AS mae,
    1 - avg(miss * miss) / nullif(var_pop(attendance), 0) AS r2
FROM forecasts
