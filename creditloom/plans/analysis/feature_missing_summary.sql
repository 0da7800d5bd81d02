-- Rank the features that still have gaps after cleaning, which shows whose history is thin.
-- uses: feature_cells
SELECT feature AS column_name, count(*) - count(number) - count(text) AS n_missing,
       100 * n_missing / count(*) AS missing_pct,
       row_number() OVER (ORDER BY n_missing DESC, feature)::INT AS missing_rank
FROM feature_cells GROUP BY feature HAVING n_missing > 0
