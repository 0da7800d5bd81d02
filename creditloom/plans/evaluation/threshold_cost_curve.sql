-- Price lost business against bad loans at cut-offs from 10% to 85%, and mark the cheapest.
-- uses: intake_confusion, finite_applications
SELECT threshold_pct, fp, fn, fp * loan * 0.15 / 1e6 AS cost_fp_millions, fn * loan * 0.60 / 1e6 AS cost_fn_millions,
       cost_fp_millions + cost_fn_millions AS total_cost_millions,
       row_number() OVER (ORDER BY fp + 4 * fn, threshold_pct) = 1 AS is_optimal
FROM (SELECT *, (SELECT avg(amt_credit) FROM finite_applications) AS loan FROM intake_confusion)
