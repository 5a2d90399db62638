-- The part of each forecast answer that does not depend on the model.
SELECT request_id, status,
    CASE WHEN status = 'ok' THEN coalesce(if(isnan(avg_ticket_price_usd), NULL, avg_ticket_price_usd), 55) END
        AS ticket_price,
    CASE WHEN status = 'ok' THEN coalesce(current_capacity, 25000) END AS capacity
FROM checked_requests LEFT JOIN team_profile USING (home_team) LEFT JOIN clubs ON team_name = home_team
