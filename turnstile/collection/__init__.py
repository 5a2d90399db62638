"""Build raw match rows from the vendor feed and fetched documents, enriched with venue, market and weather data."""
