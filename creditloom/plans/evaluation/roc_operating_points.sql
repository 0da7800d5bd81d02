-- Locate the cut-offs of 10%, 30% and 50% on the intake model's ROC curve.
-- uses: roc_curve
SELECT wanted_pct, threshold, fpr, tpr
FROM (SELECT *, unnest([10, 30, 50]) AS wanted_pct FROM roc_curve WHERE threshold IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY wanted_pct ORDER BY abs(threshold - wanted_pct / 100), threshold DESC) = 1
