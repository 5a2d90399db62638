WITH inputs(column_name) AS (
    VALUES ('attendance'), ('matchweek'), ('home_goals'), ('away_goals'), ('stadium_capacity'), ('metro_population'),
        ('avg_ticket_price_usd'), ('temperature_max'), ('precipitation_sum'), ('windspeed_max')
), known AS (
    FROM kept_matches UNPIVOT (amount FOR column_name IN (
        attendance, matchweek, home_goals, away_goals, stadium_capacity, metro_population,
        avg_ticket_price_usd, temperature_max, precipitation_sum, windspeed_max
    ))
)
SELECT column_name, (SELECT count(*) FROM kept_matches) - count(amount) AS null_count, count(amount) AS value_count,
    coalesce(median(amount), 0) AS fill_value
FROM inputs LEFT JOIN known USING (column_name)
GROUP BY column_name
