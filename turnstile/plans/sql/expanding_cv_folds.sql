WITH numbered AS (
    SELECT match_id, row_number() OVER (ORDER BY match_date, match_id) AS position, count(*) OVER () AS n
    FROM kept_matches JOIN time_split USING (match_id)
    WHERE split = 'train'
), folded AS (
    SELECT *, greatest(5 - (n - position) // nullif(n // 6, 0), 0)::INTEGER AS valid_fold FROM numbered
)
SELECT match_id, position, valid_fold, CASE WHEN valid_fold > 0
    THEN n - (6 - valid_fold) * (n // 6) END AS fold_train_rows
FROM folded
