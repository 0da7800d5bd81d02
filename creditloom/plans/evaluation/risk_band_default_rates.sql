-- Back-test the risk bands: the full model's mean risk beside the observed default rate.
-- uses: full_inputs AS model_inputs, model_scores
SELECT CASE WHEN probability < 0.2 THEN 'Low Risk' WHEN probability < 0.4 THEN 'Medium Risk' ELSE 'High Risk' END
           AS risk_band,
       count(*) AS n_applicants, sum(target)::BIGINT AS n_defaults, 100 * avg(target) AS default_rate_pct,
       100 * avg(probability) AS mean_risk_score, sum(number) AS total_credit
FROM model_scores
JOIN application_train ON id = sk_id_curr
LEFT JOIN (SELECT id, number FROM model_inputs WHERE feature = 'amt_credit') USING (id)
GROUP BY ALL
