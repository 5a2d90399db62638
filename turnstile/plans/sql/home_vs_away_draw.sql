SELECT team, as_home, as_away,
    row_number() OVER (ORDER BY as_home DESC, team) <= 3
        OR row_number() OVER (ORDER BY as_away DESC, team) <= 3 AS is_leader
FROM (SELECT home_team AS team, avg(attendance) AS as_home FROM kept_matches GROUP BY ALL)
JOIN (SELECT away_team AS team, avg(attendance) AS as_away FROM kept_matches GROUP BY ALL) USING (team)
