SELECT team_abbreviation, home_team AS team, usual_venue AS stadium, city, state_code, latitude, longitude, capacity,
    round(avg(attendance))::BIGINT AS avg_attendance, count(*) AS home_matches
FROM kept_matches
JOIN alternate_venue USING (match_id)
JOIN usual_capacities USING (home_team, season)
LEFT JOIN clubs ON team_name = home_team
WHERE season = 2025
GROUP BY ALL
