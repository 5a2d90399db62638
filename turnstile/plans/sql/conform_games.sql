WITH named AS (
    SELECT *,
        coalesce((SELECT max(team_name) FROM feed_teams WHERE team_id = home_team_id), home_team_id) AS home_team,
        coalesce((SELECT max(team_name) FROM feed_teams WHERE team_id = away_team_id), away_team_id) AS away_team
    FROM feed_deliveries
), dated AS (
    SELECT named.*, timezone(coalesce(zone.name, 'America/New_York'), timezone('UTC', kickoff))::DATE AS match_date
    FROM named LEFT JOIN clubs ON team_name = home_team LEFT JOIN pg_timezone_names() AS zone ON zone.name = time_zone
)
SELECT feed_seq, game_id AS match_id,
    coalesce(
        CASE WHEN regexp_full_match(season_name, ' *[+-]?[0-9]+(\.0+)? *')
            THEN TRY_CAST(trim(season_name) AS INTEGER) END,
        year(match_date)::INTEGER
    ) AS season,
    match_date, strftime(kickoff, '%Y-%m-%d %H:%M') AS kickoff_utc, home_team, away_team, home_score AS home_goals,
    away_score AS away_goals, attendance, coalesce(matchday, matchweek) AS matchweek,
    (knockout_game IS TRUE)::INTEGER AS is_playoff, if(knockout_game IS TRUE, 'Playoff', 'Regular Season') AS stage
FROM dated
