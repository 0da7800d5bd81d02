-- Show how many valid requests, and how much money, each threshold from 5% to 50% would approve.
-- uses: decide_loan_requests, valid_requests
WITH trials AS (
    SELECT probability, loan_amount, unnest(range(5, 51))::INT AS threshold_pct
    FROM decide_loan_requests JOIN valid_requests USING (request_id)
)
SELECT threshold_pct, count(probability) AS n_requests,
       count(*) FILTER (probability < threshold_pct / 100) AS n_approved,
       100 * n_approved / nullif(n_requests, 0) AS approval_pct,
       coalesce(sum(loan_amount) FILTER (probability < threshold_pct / 100), 0) AS approved_amount
FROM (SELECT range::INT AS threshold_pct FROM range(5, 51)) LEFT JOIN trials USING (threshold_pct)
GROUP BY threshold_pct
