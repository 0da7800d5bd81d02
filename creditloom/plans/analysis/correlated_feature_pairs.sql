-- List the pairs of features that carry nearly the same signal.
-- uses: column_correlations
SELECT column_a AS feature_a, column_b AS feature_b, n_pairs, correlation
FROM column_correlations WHERE a_no > 2 AND a_no < b_no AND abs(correlation) > 0.8
