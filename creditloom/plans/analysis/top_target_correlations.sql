-- Find the numeric columns that rise most with default.
-- uses: column_correlations
SELECT column_a AS column_name, correlation,
       row_number() OVER (ORDER BY correlation DESC, column_a)::INT AS correlation_rank
FROM column_correlations WHERE column_b = 'target' AND correlation IS NOT NULL
QUALIFY correlation_rank <= 10
