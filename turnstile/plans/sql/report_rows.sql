-- Clean matches with utilization in tenths of a per mille, whose sums are exact.
SELECT *, round(attendance_pct * 10000) AS filled FROM clean_matches
