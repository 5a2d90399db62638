WITH bounds AS (
    SELECT min(attendance) - margin AS low, max(attendance) - min(attendance) + 2 * margin AS span
    FROM (SELECT *, if(min(attendance) OVER () = max(attendance) OVER (), 0.5, 0) AS margin FROM kept_matches)
    GROUP BY margin
), bins AS (
    SELECT *, unnest(range(60))::INTEGER AS bin_index FROM bounds
)
SELECT bin_index, low + span * bin_index / 60 AS lower_edge, low + span * (bin_index + 1) / 60 AS upper_edge,
    count(attendance) AS matches
FROM bins LEFT JOIN kept_matches
    ON (attendance - low) * 60 >= span * bin_index
        AND ((attendance - low) * 60 < span * (bin_index + 1) OR bin_index = 59)
GROUP BY ALL
