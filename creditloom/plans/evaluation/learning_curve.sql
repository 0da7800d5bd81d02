-- Follow the intake model's ROC-AUC tree by tree, and find where early stopping would cut it.
-- uses: partial_scores AS grouped_scores, group_aucs
WITH records AS (SELECT grp AS round_no, auc, max(auc) OVER (ORDER BY grp) AS best_auc FROM group_aucs)
SELECT * FROM (
    SELECT round_no, auc, min(round_no) OVER (PARTITION BY best_auc) AS best_round, best_auc
    FROM records WHERE auc IS NOT NULL
)
QUALIFY round_no <= coalesce(min(round_no) FILTER (round_no = best_round + 50) OVER (), round_no)
