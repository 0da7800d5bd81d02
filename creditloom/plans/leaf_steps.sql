-- The splits above each leaf. flag is a bit that stands for the split's feature among those on the path.
-- uses: tree_nodes
WITH RECURSIVE ancestors AS (
    SELECT tree_id, node_no AS leaf_no, node_no, cover, NULL::VARCHAR AS feature, false AS is_left, 1e0 AS share
    FROM tree_nodes WHERE feature IS NULL
    UNION ALL
    SELECT up.tree_id, leaf_no, up.node_no, up.cover, up.feature, up.left_no = down.node_no, down.cover / up.cover
    FROM ancestors down
    JOIN tree_nodes up ON up.tree_id = down.tree_id AND down.node_no IN (up.left_no, up.right_no)
)
SELECT tree_id, leaf_no, node_no, feature, is_left, share,
       1 << (dense_rank() OVER (PARTITION BY tree_id, leaf_no ORDER BY feature) - 1) AS flag
FROM ancestors WHERE feature IS NOT NULL
