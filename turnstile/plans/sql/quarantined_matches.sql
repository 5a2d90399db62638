SELECT matches_raw.*, outcome AS removal_reason
FROM matches_raw JOIN screened_rows USING (row_id)
WHERE outcome NOT IN ('kept', 'unknown_debut', 'bad_date')
