-- Each host's most frequent capacity per season; ties take the smallest.
SELECT home_team, season, stadium_capacity AS capacity
FROM clean_matches
GROUP BY home_team, season, stadium_capacity
QUALIFY row_number() OVER (PARTITION BY home_team, season ORDER BY count(*) DESC, stadium_capacity) = 1
