SELECT count(*) AS matches, avg(attendance) AS avg_attendance, stddev_samp(attendance) AS std_attendance,
    min(attendance) AS min_attendance, quantile_cont(attendance, 0.25) AS q1, median(attendance) AS median_attendance,
    quantile_cont(attendance, 0.75) AS q3, max(attendance) AS max_attendance
FROM kept_matches
