-- Show what each data source is worth to the full model, in training gain and on today's applicants.
-- uses: full_inputs AS model_inputs, mean_attributions, full_model_features
SELECT family, count(*)::INT AS n_features, sum(gain_pct) AS gain_pct,
       100 * sum(size) / sum(sum(size)) OVER () AS attribution_pct
FROM full_model_features JOIN mean_attributions USING (feature) GROUP BY family
