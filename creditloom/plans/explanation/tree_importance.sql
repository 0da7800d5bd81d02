-- Rank each saved model's features by gain and splits, and count those that carry 90% and 95% of the gain.
-- uses: tree_nodes
WITH gains AS (
    SELECT model_name, feature, sum(gain) AS gain, count(*) AS n_splits
    FROM tree_nodes WHERE feature IS NOT NULL GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER by_gain::INT AS gain_rank,
           row_number() OVER (model ORDER BY n_splits DESC, feature)::INT AS split_rank,
           100 * gain / sum(gain) OVER model AS gain_pct,
           100 * sum(gain) OVER by_gain / sum(gain) OVER model AS cumulative_pct
    FROM gains
    WINDOW model AS (PARTITION BY model_name), by_gain AS (PARTITION BY model_name ORDER BY gain DESC, feature)
)
SELECT *, 1 + count_if(cumulative_pct <= 90) OVER (PARTITION BY model_name)::INT AS n_for_90,
       1 + count_if(cumulative_pct <= 95) OVER (PARTITION BY model_name)::INT AS n_for_95
FROM ranked
