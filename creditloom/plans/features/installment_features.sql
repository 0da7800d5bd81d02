-- Summarize how much and how punctually every applicant has repaid.
SELECT sk_id_curr, count(sk_id_prev) AS inst_count,
       count(*) FILTER (isfinite(delay) AND delay > 0) / count(*) AS late_payment_rate,
       avg(delay) FILTER (isfinite(delay)) AS avg_payment_delay,
       max(delay) FILTER (isfinite(delay)) AS max_payment_delay,
       coalesce(sum(amt_payment) FILTER (isfinite(amt_payment)), 0) AS total_paid
FROM (SELECT *, days_entry_payment - days_instalment AS delay FROM installments_payments)
GROUP BY sk_id_curr
