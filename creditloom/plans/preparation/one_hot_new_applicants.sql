-- Name the indicator that each new applicant sets per text column, as learned from the training rows.
-- uses: application_cells, application_fills, training_categories
WITH cells AS (
    SELECT id, feature, coalesce(text, text_fill) AS category
    FROM application_cells JOIN application_fills USING (feature) WHERE NOT is_known AND kind = 'text'
)
SELECT id AS sk_id_curr, feature AS column_name, feature || '_' || known.category AS indicator_name,
       category_no AS indicator_no,
       (SELECT count(*) FROM training_categories WHERE feature = cells.feature)::INT AS n_indicators
FROM cells LEFT JOIN training_categories known USING (feature, category)
