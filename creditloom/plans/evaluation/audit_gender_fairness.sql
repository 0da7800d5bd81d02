-- Compare the full model's approval and error rates between genders at every allowed threshold.
-- uses: full_inputs AS model_inputs, model_scores
WITH trials AS (
    SELECT code_gender, target, probability, unnest(range(5, 51))::INT AS threshold_pct
    FROM model_scores JOIN application_train ON id = sk_id_curr
    WHERE code_gender != 'XNA'
), rates AS (
    SELECT code_gender, threshold_pct, count(*) AS n_applicants, count(*) FILTER (approved) AS n_approved,
           100 * avg(approved::INT) AS approval_pct,
           100 * avg(1 - approved::INT) FILTER (target = 0) AS repaid_denied_pct,
           100 * avg(approved::INT) FILTER (target = 1) AS defaulted_approved_pct
    FROM (SELECT *, probability < threshold_pct / 100 AS approved FROM trials)
    GROUP BY code_gender, threshold_pct
)
SELECT *, approval_pct / nullif(max(approval_pct) OVER (PARTITION BY threshold_pct), 0) AS approval_ratio
FROM rates
