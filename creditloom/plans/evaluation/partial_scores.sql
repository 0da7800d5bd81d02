-- Each applicant's intake log-odds after every tree.
-- uses: intake_inputs AS model_inputs, leaf_misses
SELECT round_no AS grp, target, sum(leaf_value) OVER (PARTITION BY id ORDER BY round_no) AS score
FROM leaf_misses JOIN application_train ON id = sk_id_curr WHERE missed = 0
