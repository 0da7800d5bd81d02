-- Measure how many rows an applicant has in each history table, on average and at most.
-- uses: raw_columns, raw_cells
WITH applicants AS (SELECT table_name, id, count(*) AS n FROM raw_cells WHERE column_no = 1 GROUP BY ALL)
SELECT table_name, coalesce(sum(n), 0)::BIGINT AS n_rows, count(id) AS n_applicants,
       avg(n) AS mean_rows_per_applicant, max(n) AS max_rows_per_applicant
FROM raw_columns LEFT JOIN applicants USING (table_name)
WHERE column_no = 1 AND table_name NOT LIKE 'application%' GROUP BY table_name
