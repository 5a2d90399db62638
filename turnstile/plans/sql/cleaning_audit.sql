SELECT season, count(*) AS raw_rows,
    count(*) FILTER (outcome = 'duplicate_match_id') AS duplicate_match_id,
    count(*) FILTER (outcome = 'covid_bubble_2020') AS covid_bubble_2020,
    count(*) FILTER (outcome = 'missing_attendance') AS missing_attendance,
    count(*) FILTER (outcome = 'suspected_data_error') AS suspected_data_error,
    count(*) FILTER (outcome = 'before_debut_season') AS before_debut_season,
    count(*) FILTER (outcome = 'unknown_debut') AS unknown_debut,
    count(*) FILTER (outcome = 'bad_date') AS bad_date,
    count(*) FILTER (outcome = 'kept') AS kept,
    count(*) FILTER (outcome = 'suspected_data_error' AND attendance = 0) AS zero_attendance,
    count(*) FILTER (outcome = 'kept' AND attendance > coalesce(stadium_capacity, 25000) * 1.05) AS over_capacity,
    count(*) FILTER (outcome = 'kept' AND temperature_max IS NULL) AS imputed_temperature
FROM screened_rows
GROUP BY season
