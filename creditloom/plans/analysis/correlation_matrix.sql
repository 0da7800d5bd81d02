-- Correlate all numeric columns of the feature table, each pair over the applicants who have both.
-- uses: column_correlations
SELECT column_a, column_b, n_pairs, correlation FROM column_correlations
