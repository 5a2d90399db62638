WITH boxes AS (
    SELECT season, quantile_cont(attendance, 0.25) AS q1, median(attendance) AS median_attendance,
        quantile_cont(attendance, 0.75) AS q3
    FROM kept_matches
    GROUP BY season
)
SELECT season, count(*) AS matches, q1, median_attendance, q3,
    least(q1, min(attendance) FILTER (attendance >= q1 - 1.5 * (q3 - q1))) AS lower_whisker,
    greatest(q3, max(attendance) FILTER (attendance <= q3 + 1.5 * (q3 - q1))) AS upper_whisker,
    count(*) FILTER (attendance < q1 - 1.5 * (q3 - q1)) AS low_outliers,
    count(*) FILTER (attendance > q3 + 1.5 * (q3 - q1)) AS high_outliers
FROM kept_matches JOIN boxes USING (season)
GROUP BY season, q1, median_attendance, q3
