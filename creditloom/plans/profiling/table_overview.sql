-- List every column of the application and history tables with its kind and number of values.
-- uses: raw_columns, raw_cells
SELECT table_name, column_name, column_no, kind, count(id) AS n_rows, count(number) + count(text) AS n_present
FROM raw_columns LEFT JOIN raw_cells USING (table_name, column_name, column_no, kind)
GROUP BY ALL
