SELECT team_abbreviation, team_name, stadium_name, city, state_code, founding_year, conference, latitude, longitude,
    debut_season, avg_ticket_price_usd, stadium_capacity, metro_population, capacity_source, scrape_error,
        population_source
FROM clubs JOIN extract_stadium_capacity USING (team_abbreviation) JOIN match_metro_population USING (team_abbreviation)
