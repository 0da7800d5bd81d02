-- Show how low and high values of the intake model's most influential features push the risk.
-- uses: intake_inputs AS model_inputs, model_attributions, mean_attributions, value_groups
SELECT feature, value_group, feature_rank, count(*) AS n_applicants, avg(attribution) AS mean_attribution,
       min(attribution) AS min_attribution, max(attribution) AS max_attribution
FROM model_attributions JOIN mean_attributions USING (feature) JOIN value_groups USING (id, feature)
WHERE feature_rank <= 20 GROUP BY ALL
