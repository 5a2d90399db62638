WITH recent AS (
    SELECT match_id, home_team FROM kept_matches QUALIFY season = max(season) OVER (PARTITION BY home_team)
), wanted AS (
    SELECT *, unnest((SELECT list(feature) FROM candidate_features)) AS feature FROM recent
)
SELECT home_team, feature, coalesce(median(amount), 0) AS default_value
FROM wanted LEFT JOIN feature_values USING (match_id, feature)
GROUP BY home_team, feature
