-- Check every request against the form's limits, and name the fields that break them.
SELECT DISTINCT request_id, len(faults) = 0 AS is_valid, len(faults)::INT AS n_violations,
       coalesce(array_to_string(faults, ','), '') AS violations
FROM (
    SELECT request_id, list_filter([
        if(ext_source_2 BETWEEN 300 AND 850, NULL, 'ext_source_2'),
        if(ext_source_3 BETWEEN 300 AND 850, NULL, 'ext_source_3'),
        if(isfinite(loan_amount) AND loan_amount >= 0, NULL, 'loan_amount'),
        if(isfinite(monthly_payment) AND monthly_payment >= 0, NULL, 'monthly_payment'),
        if(age BETWEEN 18 AND 100, NULL, 'age'),
        if(years_employed BETWEEN 0 AND 50, NULL, 'years_employed'),
        if(employer_type IN ('Business Entity', 'Government', 'Self-employed', 'Other'), NULL, 'employer_type'),
        if(education IS NOT NULL, NULL, 'education'),
        if(gender IN ('M', 'F'), NULL, 'gender'),
        if(debt_ratio BETWEEN 0 AND 100, NULL, 'debt_ratio'),
        if(late_payment_rate BETWEEN 0 AND 100, NULL, 'late_payment_rate')
    ], lambda name: name IS NOT NULL) AS faults
    FROM loan_requests
)
