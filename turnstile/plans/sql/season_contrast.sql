SELECT matches, first_season, last_season, avg_attendance, raw_playoff_premium_pct, weekend_pct, summer_vs_spring_pct
FROM explore_key_findings
