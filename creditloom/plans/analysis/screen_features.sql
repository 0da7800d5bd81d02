-- Flag constant, mostly missing and collinear features.
-- uses: feature_cells, correlated_feature_pairs
SELECT feature, is_numeric, 100 * (count(*) - count(number) - count(text)) / count(*) AS missing_pct,
       missing_pct > 70 AS is_sparse, is_numeric AND count(DISTINCT number) < 2 AS is_constant,
       feature IN (SELECT feature_b FROM correlated_feature_pairs WHERE abs(correlation) > 0.85) AS is_collinear,
       NOT is_constant AS kept
FROM feature_cells GROUP BY feature, is_numeric
