-- Summarize point-of-sale arrears for everyone with such a loan, with or without recorded payments.
SELECT sk_id_curr, count(DISTINCT sk_id_prev) AS pos_loan_count, avg(sk_dpd::DOUBLE) AS pos_avg_dpd,
       max(sk_dpd) AS pos_max_dpd, avg(sk_dpd_def::DOUBLE) AS pos_avg_dpd_def
FROM pos_cash_balance GROUP BY sk_id_curr
