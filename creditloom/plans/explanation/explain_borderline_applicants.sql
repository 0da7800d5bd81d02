-- Account step by step for the intake score of everyone within two points of a cut-off.
-- uses: intake_inputs AS model_inputs, model_scores, model_attributions
WITH steps AS (
    SELECT *, least(row_number() OVER (PARTITION BY id ORDER BY abs(attribution) DESC, feature), 15)::INT AS step_no
    FROM model_scores JOIN model_attributions USING (id)
    WHERE (probability > 0.48 AND probability < 0.52) OR (probability > 0.18 AND probability < 0.22)
)
SELECT id AS sk_id_curr, step_no, if(probability > 0.48, 50, 20) AS threshold_pct, probability,
       if(step_no = 15, 'other features', min(feature)) AS feature, sum(attribution) AS attribution,
       base_value + sum(sum(attribution)) OVER (PARTITION BY id ORDER BY step_no) AS running_log_odds
FROM steps GROUP BY id, step_no, probability, base_value
