-- The unquoted fields of every well-formed line with eleven of them, each with the narrowest class that fits.
WITH records AS (
    SELECT line_id, line_no, regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^,"]*),', 1) AS fields
    FROM bureau_csv WHERE regexp_full_match(raw_line || ',', '(("([^"]|"")*"|[^,"]*),){11}')
), fields AS (
    SELECT line_id, line_no, column_no, if(raw LIKE '"%', replace(raw[2:-2], '""', '"'), raw) AS field
    FROM (SELECT *, unnest(fields) AS raw, generate_subscripts(fields, 1)::INT AS column_no FROM records)
)
SELECT *,
       CASE WHEN field IN ('', 'NA', 'N/A', 'NaN', 'null') THEN 'missing'
            WHEN field SIMILAR TO '[+-]?[0-9]+' AND TRY_CAST(field AS BIGINT) IS NOT NULL THEN 'whole'
            WHEN field SIMILAR TO '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|-?inf' THEN 'decimal'
            ELSE 'text' END AS class
FROM fields
