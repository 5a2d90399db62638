WITH correlations AS (
    SELECT feature, position AS listed, corr(amount, attendance) AS correlation
    FROM feature_values JOIN kept_matches USING (match_id)
    GROUP BY feature, position
    HAVING count(DISTINCT amount) > 1 AND count(DISTINCT attendance) > 1
)
SELECT feature, (row_number() OVER (ORDER BY round(abs(correlation), 11) DESC, listed))::INTEGER AS position,
    correlation
FROM correlations
QUALIFY position <= 15
