-- Count the statuses and product types in the histories, stray spellings included.
-- uses: raw_cells
SELECT table_name, column_name, text AS category, count(*) AS n_rows,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY table_name, column_name) AS pct
FROM raw_cells WHERE table_name IN ('bureau', 'previous_application') AND text IS NOT NULL
GROUP BY table_name, column_name, text
