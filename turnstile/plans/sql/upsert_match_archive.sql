WITH archive AS (
    SELECT match_id, season, match_date, home_team, away_team, home_goals, away_goals, attendance, last_updated_utc
    FROM screened_rows
    WHERE outcome <> 'duplicate_match_id'
), incoming AS (
    SELECT match_id, season, match_date, home_team, away_team, home_goals, away_goals, attendance, last_updated_utc
    FROM stream_game_upserts
), actions AS (
    SELECT match_id, CASE
        WHEN archive.match_id IS NULL THEN 'inserted'
        WHEN incoming.match_id IS NULL THEN 'untouched'
        WHEN incoming.last_updated_utc > coalesce(archive.last_updated_utc, '-infinity') THEN 'updated'
        ELSE 'stale'
    END AS action
    FROM archive FULL JOIN incoming USING (match_id)
)
SELECT * FROM actions JOIN archive USING (match_id) WHERE action IN ('stale', 'untouched')
UNION ALL
SELECT * FROM actions JOIN incoming USING (match_id) WHERE action IN ('inserted', 'updated')
