-- The distinct feed rows with their kickoff in UTC.
SELECT DISTINCT *, CASE
    WHEN regexp_full_match(coalesce(date_time_utc, game_date), '\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d UTC|T\d\d:\d\d:\d\dZ)')
    THEN try_strptime(coalesce(date_time_utc, game_date), ['%Y-%m-%d %H:%M:%S UTC', '%Y-%m-%dT%H:%M:%SZ'])
END AS kickoff
FROM game_feed
