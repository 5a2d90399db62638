"""Reports, exploratory statistics and dashboard tables built from cleaned match data."""
