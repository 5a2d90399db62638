SELECT attribute, label, count(*) AS clubs
FROM (
    SELECT 'capacity_source' AS attribute, capacity_source AS label FROM build_stadium_market
    UNION ALL SELECT 'scrape_error', scrape_error FROM build_stadium_market WHERE scrape_error IS NOT NULL
    UNION ALL SELECT 'population_source', population_source FROM build_stadium_market
)
GROUP BY attribute, label
