-- Rank the application columns that have gaps, and mark those that cleaning would drop.
-- uses: table_overview
SELECT column_name, n_rows - n_present AS n_missing, 100 * n_missing / n_rows AS missing_pct,
       row_number() OVER (ORDER BY n_present, column_name)::INT AS missing_rank, missing_pct > 40 AS too_sparse
FROM table_overview WHERE table_name = 'application_train' AND n_present < n_rows
