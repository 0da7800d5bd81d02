-- Trace the intake model's exact ROC curve over every distinct probability.
-- uses: intake_scores
WITH points AS (
    SELECT probability AS threshold, sum(sum(1 - target)) OVER falling AS fp, sum(sum(target)) OVER falling AS tp
    FROM intake_scores GROUP BY probability WINDOW falling AS (ORDER BY probability DESC)
), corners AS (
    SELECT * FROM points WINDOW falling AS (ORDER BY threshold DESC)
    QUALIFY (2 * fp = lag(fp) OVER falling + lead(fp) OVER falling
             AND 2 * tp = lag(tp) OVER falling + lead(tp) OVER falling) IS NOT TRUE
    UNION ALL SELECT NULL, 0, 0
)
SELECT fp::BIGINT AS fp, tp::BIGINT AS tp, threshold,
       fp / nullif(max(fp) OVER (), 0) AS fpr, tp / nullif(max(tp) OVER (), 0) AS tpr
FROM corners
