-- The training applications with the intake model's output.
-- uses: intake_inputs AS model_inputs, model_scores
SELECT * FROM application_train JOIN model_scores ON id = sk_id_curr
