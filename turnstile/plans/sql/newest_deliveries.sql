SELECT *
FROM feed_deliveries
QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY last_updated_utc DESC NULLS LAST, feed_seq DESC) = 1
