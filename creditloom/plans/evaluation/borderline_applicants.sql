-- List the applicants whom the full model puts within two points of a cut-off, for a second look.
-- uses: full_inputs AS model_inputs, model_scores
SELECT sk_id_curr, target, probability FROM application_train JOIN model_scores ON id = sk_id_curr
WHERE probability > 0.48 AND probability < 0.52
