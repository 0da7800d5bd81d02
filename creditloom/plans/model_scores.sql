-- The model's output for each row of model_inputs.
-- uses: leaf_misses
SELECT id, sum(leaf_value ORDER BY round_no) AS log_odds, 1 / (1 + exp(-log_odds)) AS probability
FROM leaf_misses WHERE missed = 0 GROUP BY id
