-- Rank application columns by their mean effect on intake scores, and mark the weakest 30% for removal.
-- uses: intake_inputs AS model_inputs, mean_attributions
SELECT *, row_number() OVER (ORDER BY mean_abs_attribution DESC, feature)::INT AS importance_rank,
       quantile_cont(mean_abs_attribution, 0.3) OVER () AS cutoff, mean_abs_attribution >= cutoff AS kept
FROM (
    SELECT feature, coalesce(size, 0) AS mean_abs_attribution
    FROM (SELECT DISTINCT feature FROM model_inputs) LEFT JOIN mean_attributions USING (feature)
)
