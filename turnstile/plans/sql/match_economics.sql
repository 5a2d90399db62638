WITH filled AS (
    SELECT match_id, attendance, coalesce(stadium_capacity, 25000) AS stadium_capacity,
        coalesce(avg_ticket_price_usd, 55) AS avg_ticket_price_usd,
        coalesce(home_goals, 0) AS home_goals, coalesce(away_goals, 0) AS away_goals
    FROM kept_matches
)
SELECT match_id, stadium_capacity,
    CASE WHEN stadium_capacity = 0 THEN 1.05
        ELSE round_even(least(greatest(attendance / stadium_capacity, 0), 1.05) * 10000, 0) / 10000
    END AS attendance_pct,
    avg_ticket_price_usd, round_even(attendance * avg_ticket_price_usd, 0) AS estimated_revenue,
    home_goals, away_goals, home_goals - away_goals AS goal_diff
FROM filled
