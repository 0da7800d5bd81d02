-- Roll earlier requests up to one checked row per applicant.
SELECT sk_id_curr, count(sk_id_prev) AS prev_app_count,
       avg(credit) AS prev_credit_mean, coalesce(sum(credit), 0) AS prev_credit_sum,
       max(credit) AS prev_credit_max, min(credit) AS prev_credit_min,
       avg(asked) AS prev_application_mean, coalesce(sum(asked), 0) AS prev_application_sum,
       avg(annuity) AS prev_annuity_mean, max(annuity) AS prev_annuity_max,
       avg(down_payment) AS prev_down_payment_mean, max(down_payment) AS prev_down_payment_max,
       avg(term) AS prev_cnt_payment_mean, coalesce(sum(term), 0) AS prev_cnt_payment_sum,
       sum(name_contract_status = 'Approved')::BIGINT AS prev_approved,
       sum(name_contract_status = 'Canceled')::BIGINT AS prev_canceled,
       sum(name_contract_status = 'Refused')::BIGINT AS prev_refused,
       sum(name_contract_status = 'Unused offer')::BIGINT AS prev_unused_offer,
       sum(name_contract_type = 'Cash loans')::BIGINT AS prev_type_cash_loans,
       sum(name_contract_type = 'Consumer loans')::BIGINT AS prev_type_consumer_loans,
       sum(name_contract_type = 'Revolving loans')::BIGINT AS prev_type_revolving_loans,
       sum(name_contract_type = 'XNA')::BIGINT AS prev_type_xna,
       prev_approved / nullif(prev_app_count, 0) AS prev_approval_ratio,
       prev_refused / nullif(prev_app_count, 0) AS prev_refused_ratio,
       prev_credit_sum / nullif(prev_application_sum, 0) AS prev_credit_application_ratio
FROM (
    SELECT *, if(isfinite(amt_credit), amt_credit, NULL) AS credit,
           if(isfinite(amt_application), amt_application, NULL) AS asked,
           if(isfinite(amt_annuity), amt_annuity, NULL) AS annuity,
           if(isfinite(amt_down_payment), amt_down_payment, NULL) AS down_payment,
           if(isfinite(cnt_payment), cnt_payment, NULL) AS term
    FROM previous_application
)
GROUP BY sk_id_curr
