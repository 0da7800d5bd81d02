-- Shapley values for each row of model_inputs, by going through every coalition of each leaf's features.
-- uses: tree_nodes, leaf_steps, leaf_misses
WITH players AS (
    SELECT tree_id, leaf_no, feature, flag, product(share) AS share,
           count(*) OVER (PARTITION BY tree_id, leaf_no)::INT AS n
    FROM leaf_steps GROUP BY tree_id, leaf_no, feature, flag
), memberships AS (
    SELECT *, coalition & flag > 0 AS is_member, bit_count(coalition)::INT - is_member::INT AS n_others
    FROM (SELECT *, unnest(range(1 << n)) AS coalition FROM players)
), terms AS (
    SELECT tree_id, leaf_no, coalition, feature,
           if(is_member, 1, -1) * factorial(n_others) * factorial(n - n_others - 1) / factorial(n)
           * product(if(is_member, 1, share)) OVER (PARTITION BY tree_id, leaf_no, coalition) AS term
    FROM memberships
), parts AS (
    SELECT tree_id, leaf_no, missed, feature, sum(term) AS part
    FROM (SELECT DISTINCT tree_id, leaf_no, missed FROM leaf_misses) JOIN terms USING (tree_id, leaf_no)
    WHERE coalition & missed = 0
    GROUP BY ALL
), tree_means AS (
    SELECT sum(leaf_value * cover) / sum(cover) AS mean_leaf
    FROM tree_nodes WHERE feature IS NULL AND model_name IN (SELECT model_name FROM model_inputs) GROUP BY tree_id
)
SELECT id, feature, sum(leaf_value * part) AS attribution, (SELECT sum(mean_leaf) FROM tree_means) AS base_value
FROM leaf_misses JOIN parts USING (tree_id, leaf_no, missed)
GROUP BY id, feature
