WITH slices(condition_type, condition_value) AS (
    VALUES ('All Games', 'All'), ('Rain', 'Rainy'), ('Rain', 'Dry'), ('Temperature', 'Extreme Heat (>35C)'),
        ('Temperature', 'Cold (<4C)'), ('Temperature', 'Normal')
), members AS (
    SELECT attendance, unnest([
        'All',
        if(is_rainy = 1, 'Rainy', 'Dry'),
        CASE WHEN is_extreme_heat = 1 THEN 'Extreme Heat (>35C)' WHEN is_cold = 1 THEN 'Cold (<4C)' ELSE 'Normal' END
    ]) AS condition_value
    FROM clean_matches
    WHERE is_playoff = 0
)
SELECT condition_type, condition_value, count(attendance) AS sample_count,
    round(avg(attendance))::BIGINT AS avg_attendance
FROM slices LEFT JOIN members USING (condition_value)
GROUP BY ALL
