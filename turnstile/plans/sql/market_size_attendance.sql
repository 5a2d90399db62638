SELECT market_size_tier, count(DISTINCT home_team) AS teams_in_tier, count(*) AS total_games,
    round(avg(attendance))::BIGINT AS avg_attendance,
    round(sum(filled) / (count(*) * 10)) / 10 AS avg_utilization_pct,
    round(sum(round(avg_ticket_price_usd * 1e6)) / (count(*) * 1e4)) / 100 AS avg_ticket_price,
    round(avg(estimated_revenue))::BIGINT AS avg_estimated_revenue
FROM report_rows
WHERE is_playoff = 0
GROUP BY ALL
