-- The ROC-AUC of each grp in grouped_scores, from the defaults' mean rank.
SELECT grp, count(score) AS n_applicants, count(score) FILTER (target = 1) AS n_defaults,
       (sum(mid_rank) FILTER (target = 1 AND score IS NOT NULL) - n_defaults * (n_defaults + 1) / 2)
       / nullif(n_defaults * (n_applicants - n_defaults), 0) AS auc
FROM (
    SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank
    FROM grouped_scores WINDOW rising AS (PARTITION BY grp ORDER BY score NULLS LAST)
)
GROUP BY grp
