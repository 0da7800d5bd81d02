-- The raw training applications as input to the intake model.
-- uses: application_cells
SELECT 'intake' AS model_name, id, feature, number, text FROM application_cells WHERE is_known
