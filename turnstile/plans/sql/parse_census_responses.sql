WITH answers AS (
    SELECT response_id, TRY_CAST(TRY_CAST(payload AS JSON) AS VARCHAR[][]) AS lines FROM census_responses
    WHERE http_status = 200
), areas AS (
    SELECT response_id, generate_subscripts(lines, 1) - 1 AS row_index,
        unnest(lines)[list_position(lines[1], 'NAME')] AS area_name,
        unnest(lines)[list_position(lines[1], 'POP_2023')] AS people
    FROM answers
    WHERE list_has_all(lines[1], ['NAME', 'POP_2023'])
)
SELECT response_id, row_index::INTEGER AS row_index, area_name,
    CASE WHEN regexp_full_match(people, ' *[+-]?[0-9]+(\.0+)? *')
        THEN TRY_CAST(trim(people) AS BIGINT) END AS population
FROM areas
WHERE row_index > 0
