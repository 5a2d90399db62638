-- Every raw row with its text columns parsed and its outcome under the quality rules.
WITH numbers AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(season, ' *[+-]?[0-9]+(\.[0-9]+)? *') THEN trim(season)::DOUBLE END AS season,
        CASE WHEN regexp_full_match(attendance, ' *[+-]?[0-9]+(\.[0-9]+)? *')
            THEN trim(attendance)::DOUBLE END AS attendance,
        CASE WHEN regexp_full_match(temperature_max, ' *[+-]?[0-9]+(\.[0-9]+)? *')
            THEN trim(temperature_max)::DOUBLE END AS temperature_max,
        CASE WHEN regexp_full_match(match_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND match_date >= '0001'
            THEN TRY_CAST(match_date AS DATE) END AS match_date,
        if(isnan(avg_ticket_price_usd), NULL, avg_ticket_price_usd) AS avg_ticket_price_usd,
        if(isnan(precipitation_sum), NULL, precipitation_sum) AS precipitation_sum,
        if(isnan(windspeed_max), NULL, windspeed_max) AS windspeed_max
    )
    FROM matches_raw
), typed AS (
    SELECT * REPLACE (CASE WHEN season = floor(season) THEN TRY_CAST(season AS INTEGER) END AS season) FROM numbers
), judged AS (
    SELECT *, CASE
        WHEN row_id > min(row_id) OVER (PARTITION BY match_id) THEN 'duplicate_match_id'
        WHEN season = 2020 THEN 'covid_bubble_2020'
        WHEN attendance IS NULL THEN 'missing_attendance'
        WHEN attendance < 2000 THEN 'suspected_data_error'
        WHEN season < debut_season THEN 'before_debut_season'
    END AS reason
    FROM typed
)
SELECT * EXCLUDE (reason), CASE
    WHEN reason IS NOT NULL THEN reason
    WHEN (season IS NULL OR debut_season IS NULL) AND EXISTS (FROM judged WHERE reason = 'before_debut_season')
        THEN 'unknown_debut'
    WHEN match_date IS NULL OR season IS NULL THEN 'bad_date'
    ELSE 'kept'
END AS outcome
FROM judged
