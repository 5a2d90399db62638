WITH seasons AS (
    SELECT season
    FROM kept_matches
    GROUP BY season
    QUALIFY season < max(season) OVER () OR bool_or(is_playoff = 1) OR month(max(match_date)) >= 11
)
SELECT match_id, season, test_season,
    CASE WHEN season < test_season THEN 'train' WHEN season = test_season THEN 'test' ELSE 'later' END AS split
FROM (SELECT *, (SELECT max(season) FROM seasons) AS test_season FROM kept_matches)
