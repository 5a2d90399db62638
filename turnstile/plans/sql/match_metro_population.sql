SELECT team_abbreviation, coalesce(max(population), fallback_population, 1000000) AS metro_population,
    CASE WHEN max(population) IS NOT NULL THEN 'census_api' WHEN metro_hint IS NULL THEN 'statscan_hardcoded'
        ELSE 'hardcoded_fallback' END AS population_source
FROM clubs LEFT JOIN parse_census_responses ON contains(lower(area_name), lower(metro_hint))
GROUP BY team_abbreviation, fallback_population, metro_hint
