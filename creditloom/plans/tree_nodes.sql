-- One row per node of the saved models.
SELECT model_name, tree_id, round_no, unnest(nodes, max_depth := 2) FROM model_trees
