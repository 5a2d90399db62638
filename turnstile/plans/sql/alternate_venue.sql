WITH usual AS (
    SELECT home_team, season, stadium_name AS usual_venue
    FROM kept_matches
    WHERE stadium_name IS NOT NULL
    GROUP BY home_team, season, stadium_name
    QUALIFY row_number() OVER (PARTITION BY home_team, season ORDER BY count(*) DESC, stadium_name) = 1
)
SELECT match_id, usual_venue, coalesce(stadium_name <> usual_venue, false)::INTEGER AS is_alternate_venue
FROM kept_matches LEFT JOIN usual USING (home_team, season)
