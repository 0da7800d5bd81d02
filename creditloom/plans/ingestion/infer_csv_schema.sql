-- Infer each delivered column's type from all lines, and count the fields that speak for each type.
-- uses: delivered_fields
SELECT column_no, min(field) FILTER (line_no = 1) AS column_name,
       count(*) FILTER (line_no > 1 AND class = 'missing') AS n_missing,
       count(*) FILTER (line_no > 1 AND class = 'whole') AS n_whole,
       count(*) FILTER (line_no > 1 AND class = 'decimal') AS n_decimal,
       count(*) FILTER (line_no > 1 AND class = 'text') AS n_text,
       CASE WHEN n_text > 0 THEN 'string' WHEN n_whole > 0 AND n_decimal = 0 THEN 'bigint' ELSE 'double' END
           AS inferred_type
FROM delivered_fields GROUP BY column_no
