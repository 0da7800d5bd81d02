-- The feature table as input to the full model.
-- uses: feature_cells
SELECT 'full' AS model_name, id, feature, number, text FROM feature_cells
