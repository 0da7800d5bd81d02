-- Approve or deny each valid request, with a risk band and four reasons.
-- uses: request_inputs AS model_inputs, model_scores, request_key_factors
SELECT request_id, probability, 100 * probability AS risk_score,
       if(probability < 0.2, 'APPROVED', 'DENIED') AS decision,
       CASE WHEN risk_score < 20 THEN 'Low Risk' WHEN risk_score < 40 THEN 'Medium Risk' ELSE 'High Risk' END
           AS risk_band,
       max(assessment) FILTER (factor = 'ext_source_2') AS score_2_factor,
       max(assessment) FILTER (factor = 'ext_source_3') AS score_3_factor,
       max(assessment) FILTER (factor = 'debt_ratio') AS debt_factor,
       max(assessment) FILTER (factor = 'late_payment_rate') AS payment_factor
FROM model_scores JOIN request_key_factors ON id = request_id GROUP BY request_id, probability
