-- The bureau features of the rows in credits.
SELECT sk_id_curr, count(sk_id_bureau) AS bureau_credit_count,
       avg(credit) AS bureau_credit_sum_mean, coalesce(sum(credit), 0) AS bureau_credit_sum_sum,
       max(credit) AS bureau_credit_sum_max, min(credit) AS bureau_credit_sum_min,
       coalesce(sum(debt), 0) AS bureau_debt_sum, avg(debt) AS bureau_debt_mean, max(debt) AS bureau_debt_max,
       max(overdue) AS bureau_overdue_max, avg(overdue) AS bureau_overdue_mean,
       max(credit_day_overdue) AS bureau_days_overdue_max, avg(days_credit) AS bureau_days_credit_mean,
       min(days_credit) AS bureau_days_credit_min, max(days_credit) AS bureau_days_credit_max,
       coalesce(sum(cnt_credit_prolong), 0)::BIGINT AS bureau_prolong_sum,
       avg(annuity) AS bureau_annuity_mean, coalesce(sum(annuity), 0) AS bureau_annuity_sum,
       sum(credit_active = 'Active')::BIGINT AS bureau_active,
       sum(credit_active = 'Bad debt')::BIGINT AS bureau_bad_debt,
       sum(credit_active = 'Closed')::BIGINT AS bureau_closed,
       sum(credit_active = 'Sold')::BIGINT AS bureau_sold,
       bureau_debt_sum / nullif(bureau_credit_sum_sum, 0) AS bureau_debt_credit_ratio,
       bureau_active / nullif(bureau_credit_count, 0) AS bureau_active_ratio
FROM (
    SELECT *, if(isfinite(amt_credit_sum), amt_credit_sum, NULL) AS credit,
           if(isfinite(amt_credit_sum_debt), amt_credit_sum_debt, NULL) AS debt,
           if(isfinite(amt_credit_max_overdue), amt_credit_max_overdue, NULL) AS overdue,
           if(isfinite(amt_annuity), amt_annuity, NULL) AS annuity
    FROM credits
)
GROUP BY sk_id_curr
