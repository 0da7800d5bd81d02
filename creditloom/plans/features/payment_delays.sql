-- Work out for every payment how many days early or late it was.
SELECT sk_id_curr, sk_id_prev, num_instalment_number,
       if(isfinite(days_entry_payment - days_instalment), days_entry_payment - days_instalment, NULL) AS payment_delay,
       if(payment_delay > 0, 1, 0) AS late_payment
FROM installments_payments
