SELECT if(month IS NULL, 'day_of_week', 'month') AS dimension, coalesce(month, day_of_week) AS bucket,
    count(*) AS matches,
    avg(attendance) AS avg_attendance, avg(temperature_max * 9 / 5 + 32) AS avg_temp_f
FROM clean_matches
GROUP BY GROUPING SETS ((month), (day_of_week))
