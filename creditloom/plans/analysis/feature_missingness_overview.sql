-- One row on how gaps are spread over the columns of the feature table.
-- uses: feature_cells
WITH gaps AS (
    SELECT count(*) - count(number) - count(text) AS n, 100 * n / count(*) AS pct FROM feature_cells GROUP BY feature
    UNION ALL SELECT 0, 0 FROM (VALUES ('sk_id_curr'), ('target'))
)
SELECT count(*)::INT AS n_columns, count_if(n > 0)::INT AS n_columns_with_gaps, sum(n)::BIGINT AS n_missing_cells,
       avg(pct) AS mean_pct, stddev_samp(pct) AS std_pct, min(pct) AS min_pct, quantile_cont(pct, 0.25) AS q1_pct,
       median(pct) AS median_pct, quantile_cont(pct, 0.75) AS q3_pct, max(pct) AS max_pct
FROM gaps
