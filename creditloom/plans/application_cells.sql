-- The feature cells of known and new applications.
-- uses: raw_cells
SELECT table_name, table_name = 'application_train' AS is_known, id,
       column_name AS feature, column_no, kind, number, text
FROM raw_cells
WHERE table_name IN ('application_train', 'application_test') AND column_name NOT IN ('sk_id_curr', 'target')
