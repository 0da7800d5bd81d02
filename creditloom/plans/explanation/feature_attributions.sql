-- Split every applicant's intake score into exact contributions per feature.
-- uses: intake_inputs AS model_inputs, model_attributions
SELECT id AS sk_id_curr, feature, attribution, base_value FROM model_attributions
