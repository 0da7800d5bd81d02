-- Set each income group's default rate beside the outside debt that its applicants carry.
-- uses: bureau_features
SELECT name_income_type, count(*) AS n_applicants, 100 * avg(target) AS default_rate_pct,
       count(bureau_features.sk_id_curr) AS n_with_bureau, coalesce(sum(bureau_debt_sum), 0) AS total_debt,
       avg(bureau_debt_credit_ratio) AS mean_debt_credit_ratio
FROM application_train LEFT JOIN bureau_features USING (sk_id_curr)
WHERE name_income_type IS NOT NULL GROUP BY name_income_type
