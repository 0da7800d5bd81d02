-- The cells of the feature rows of known and new applicants.
-- uses: cleaned_cells, bureau_features, previous_application_features, payment_balance_features
WITH histories AS (
    SELECT is_known, sk_id_curr AS id, COLUMNS(* EXCLUDE (is_known, sk_id_curr))::DOUBLE
    FROM (SELECT DISTINCT is_known, id AS sk_id_curr FROM cleaned_cells)
    LEFT JOIN bureau_features USING (sk_id_curr)
    LEFT JOIN previous_application_features USING (sk_id_curr)
    LEFT JOIN payment_balance_features USING (sk_id_curr)
), history_columns AS (
    SELECT column_name AS feature, 1000 + row_number() OVER () AS column_no FROM (DESCRIBE SELECT * FROM histories)
)
SELECT * FROM cleaned_cells
UNION ALL
SELECT is_known, id, feature, column_no, true, number, NULL
FROM histories UNPIVOT INCLUDE NULLS (number FOR feature IN (COLUMNS(* EXCLUDE (is_known, id))))
JOIN history_columns USING (feature)
