-- The correlation of every ordered pair of numeric columns of the feature table, with their places in it.
-- uses: feature_cells
WITH numbers AS (
    SELECT id, feature, column_no, number FROM feature_cells WHERE is_numeric
    UNION ALL SELECT sk_id_curr, 'sk_id_curr', 1, sk_id_curr FROM application_train
    UNION ALL SELECT sk_id_curr, 'target', 2, target FROM application_train
)
SELECT a.feature AS column_a, b.feature AS column_b, a.column_no AS a_no, b.column_no AS b_no,
       count(a.number + b.number) AS n_pairs,
       if(isfinite(corr(a.number, b.number)), corr(a.number, b.number), NULL) AS correlation
FROM numbers a JOIN numbers b USING (id) GROUP BY ALL
