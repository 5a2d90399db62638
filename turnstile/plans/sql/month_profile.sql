WITH wanted AS (
    SELECT (n // 2 + 1)::INTEGER AS month, (n % 2)::INTEGER AS is_playoff FROM range(24) AS numbers(n)
), based AS (
    SELECT *, CASE
        WHEN EXISTS (FROM clean_matches AS m WHERE m.month = w.month AND m.is_playoff = w.is_playoff)
            THEN 'month_and_type'
        WHEN EXISTS (FROM clean_matches AS m WHERE m.month = w.month) THEN 'month'
        ELSE 'all'
    END AS basis
    FROM wanted AS w
)
SELECT w.month, w.is_playoff, basis, median(matchweek::DOUBLE) AS matchweek,
    median(days_since_season_start::DOUBLE) AS days_since_season_start
FROM based AS w
LEFT JOIN clean_matches AS m ON basis = 'all' OR (m.month = w.month
    AND (basis = 'month' OR m.is_playoff = w.is_playoff))
GROUP BY ALL
