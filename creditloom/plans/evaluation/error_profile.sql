-- Describe whom the intake model gets right and wrong, by income, loan size, age and tenure.
-- uses: intake_inputs AS model_inputs, model_scores, finite_applications
SELECT if((probability >= 0.5) = (target = 1), 'True ', 'False ') || if(probability >= 0.5, 'Positive', 'Negative')
           AS prediction_type,
       count(*) AS n_applicants, avg(amt_income_total) AS mean_amt_income_total, avg(amt_credit) AS mean_amt_credit,
       avg(amt_annuity) AS mean_amt_annuity, avg(days_birth) AS mean_days_birth,
       avg(days_employed) AS mean_days_employed
FROM finite_applications JOIN model_scores ON id = sk_id_curr GROUP BY ALL
