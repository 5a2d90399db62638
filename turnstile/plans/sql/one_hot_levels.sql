WITH attributes AS (
    SELECT match_id, unnest(['conf_', 'tier_', 'stage_']) AS prefix,
        unnest([conference, market_size_tier, season_stage]) AS own
    FROM kept_matches JOIN fixture_context USING (match_id)
)
SELECT match_id, prefix || level AS indicator, coalesce(own = level, false)::INTEGER AS is_set
FROM attributes JOIN (SELECT DISTINCT prefix, own AS level FROM attributes WHERE own IS NOT NULL) USING (prefix)
