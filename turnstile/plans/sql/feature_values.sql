-- One row per match and pre-match feature that has a value.
SELECT match_id, feature, position, amount
FROM (
    SELECT match_id, COLUMNS(* EXCLUDE (match_id, match_date, home_team, away_team))::DOUBLE FROM export_model_features
) UNPIVOT (amount FOR feature IN (COLUMNS(* EXCLUDE (match_id))))
JOIN candidate_features USING (feature)
