SELECT row_id, match_id, season, match_date, attendance, outcome FROM screened_rows
