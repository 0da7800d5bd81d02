-- The feature rows of new applicants as input to the full model.
-- uses: applicant_cells
SELECT 'full' AS model_name, id, feature, number, text FROM applicant_cells WHERE NOT is_known
