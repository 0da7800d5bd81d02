-- For each row of model_inputs and each leaf, the flags of the features that lead the row away from it.
-- uses: tree_nodes, leaf_steps
WITH visits AS (
    SELECT * FROM (SELECT DISTINCT model_name, id FROM model_inputs) JOIN tree_nodes USING (model_name)
), turns AS (
    SELECT id, tree_id, node_no,
           CASE WHEN number IS NULL AND text IS NULL THEN missing_left
                ELSE coalesce(number <= threshold, list_contains(categories, text), false) END AS goes_left
    FROM visits LEFT JOIN model_inputs USING (id, feature)
), misses AS (
    SELECT id, tree_id, leaf_no AS node_no, bit_or(flag) AS missed
    FROM turns JOIN leaf_steps USING (tree_id, node_no)
    WHERE goes_left <> is_left
    GROUP BY id, tree_id, leaf_no
)
SELECT id, tree_id, round_no, node_no AS leaf_no, leaf_value, coalesce(missed, 0) AS missed
FROM visits LEFT JOIN misses USING (id, tree_id, node_no)
WHERE feature IS NULL
