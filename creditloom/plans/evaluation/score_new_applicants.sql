-- Score new applicants with the full model, using their history and the training fill values.
-- uses: new_applicant_inputs AS model_inputs, model_scores
SELECT id AS sk_id_curr, log_odds, probability, (probability >= 0.5)::INT AS predicted FROM model_scores
