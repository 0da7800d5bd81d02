-- The intake model's exact ROC-AUC overall and within each contract type, gender and income type.
-- uses: segment_scores AS grouped_scores, group_aucs
SELECT grp.*, n_applicants, n_defaults, auc FROM group_aucs
