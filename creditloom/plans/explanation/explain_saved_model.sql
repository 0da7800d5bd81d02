-- Say for every applicant what pushes the full model's score up and down, and which feature most.
-- uses: full_inputs AS model_inputs, model_scores, model_attributions
SELECT id AS sk_id_curr, log_odds, probability, base_value,
       sum(greatest(attribution, 0)) AS risk_up, sum(least(attribution, 0)) AS risk_down,
       first(feature ORDER BY abs(attribution) DESC, feature) AS top_feature,
       first(attribution ORDER BY abs(attribution) DESC, feature) AS top_attribution,
       probability > 0.48 AND probability < 0.52 AS is_borderline
FROM model_scores JOIN model_attributions USING (id) GROUP BY id, log_odds, probability, base_value
