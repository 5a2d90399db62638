SELECT match_id, match_date, home_team, away_team, season, matchweek, round(attendance)::BIGINT AS attendance,
    round(filled / 10) / 10 AS utilization_pct, is_rivalry, is_playoff, temperature_max AS temp_c, is_rainy,
    estimated_revenue::BIGINT AS estimated_revenue
FROM report_rows
ORDER BY report_rows.attendance DESC, match_id
LIMIT 10
