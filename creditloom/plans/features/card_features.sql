-- Summarize balances and arrears for every card holder, with or without recorded payments.
SELECT sk_id_curr, count(DISTINCT sk_id_prev) AS cc_loan_count,
       avg(amt_balance) FILTER (isfinite(amt_balance)) AS cc_avg_balance,
       max(amt_balance) FILTER (isfinite(amt_balance)) AS cc_max_balance,
       avg(sk_dpd::DOUBLE) AS cc_avg_dpd, max(sk_dpd) AS cc_max_dpd
FROM credit_card_balance GROUP BY sk_id_curr
