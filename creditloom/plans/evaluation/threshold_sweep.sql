-- The intake model's confusion matrix, precision, recall and accuracy at cut-offs from 10% to 80%.
-- uses: intake_confusion
SELECT *, tp / greatest(tp + fp, 1) AS precision_score, tp / greatest(tp + fn, 1) AS recall_score,
       (tp + tn) / (tn + fp + fn + tp) AS accuracy
FROM intake_confusion WHERE threshold_pct IN (10, 20, 30, 40, 50, 60, 70, 80)
