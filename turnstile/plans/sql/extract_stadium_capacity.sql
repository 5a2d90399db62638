-- Patterns are enough for pages without nested tables and with few kinds of entity.
WITH pages AS (
    SELECT page_title, http_status = 200 AND html IS NOT NULL AS served,
        nullif(regexp_extract(html, '(?s)<table[^>]* class="([^"]* )?infobox( [^"]*)?".*?</table>'), '') AS infobox
    FROM stadium_pages
    QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY page_title)
), cells AS (
    SELECT *, regexp_extract(list_filter(
        string_split(infobox, '<tr'), lambda line: regexp_matches(line, '(?is)<th.*capacity.*</th>')
            AND line LIKE '%<td%'
    )[1], '(?s)<td[^>]*>(.*?)</td>', 1) AS cell
    FROM pages
), numbers AS (
    SELECT *, TRY_CAST(
        cell.regexp_replace('<[^>]*>|&nbsp;', ' ', 'g').replace('&#91;', '[').replace('&#93;', ']')
            .regexp_replace('(?s)\[.*?\]', '', 'g').regexp_replace('(?s)\(.*?\)', '', 'g')
            .regexp_extract('\S+').regexp_replace('[^0-9]', '', 'g')
        AS INTEGER) AS scraped_capacity
    FROM cells
), judged AS (
    SELECT *, CASE
        WHEN served IS NOT TRUE THEN 'no_page'
        WHEN infobox IS NULL THEN 'no_infobox'
        WHEN cell IS NULL THEN 'no_capacity_row'
        WHEN scraped_capacity IS NULL THEN 'no_number'
        WHEN fallback_capacity > 0 AND 4 * abs(scraped_capacity::BIGINT - fallback_capacity) > fallback_capacity
            THEN 'implausible'
    END AS scrape_error
    FROM clubs LEFT JOIN numbers USING (page_title)
)
SELECT team_abbreviation, scraped_capacity,
    if(scrape_error IS NULL, scraped_capacity, coalesce(fallback_capacity, 25000)) AS stadium_capacity,
    if(scrape_error IS NULL, 'wikipedia_scraped', 'hardcoded_fallback') AS capacity_source, scrape_error
FROM judged
