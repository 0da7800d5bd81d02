-- The cells of the feature table, each with its applicant's label.
-- uses: applicant_cells
SELECT id, target, feature, column_no, is_numeric, number, text
FROM applicant_cells JOIN application_train ON id = sk_id_curr
WHERE is_known
