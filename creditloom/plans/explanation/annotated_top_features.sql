-- Present the full model's strongest features with their plain-language notes.
-- uses: full_model_features
SELECT feature, gain_rank, gain_pct, coalesce(title, family) AS title, relevance
FROM full_model_features LEFT JOIN feature_glossary USING (feature) WHERE gain_rank <= 10
