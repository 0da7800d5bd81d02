-- Measure how well each outside rating ranks defaults on its own. A lower rating means more risk.
-- uses: external_risks AS grouped_scores, group_aucs
SELECT grp AS score_name, n_applicants AS n_scored, n_defaults, auc FROM group_aucs
