-- The full model's features with their share of the gain and their family.
-- uses: tree_importance
SELECT feature, gain_rank, gain_pct,
       CASE WHEN starts_with(feature, 'bureau_') THEN 'Bureau'
            WHEN starts_with(feature, 'prev_') THEN 'Previous Apps'
            WHEN starts_with(feature, 'ext_source') THEN 'External Scores'
            WHEN regexp_matches(feature, 'payment|paid|late') THEN 'Payment Behavior'
            ELSE 'Application' END AS family
FROM tree_importance WHERE model_name = 'full'
