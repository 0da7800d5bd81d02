-- The eleven features that follow from each valid request.
-- uses: valid_requests, match_request_categories
SELECT request_id AS id, unnest([
    ('ext_source_2', (ext_source_2 - 300) / 550, NULL),
    ('ext_source_3', (ext_source_3 - 300) / 550, NULL),
    ('amt_credit', loan_amount, NULL),
    ('amt_annuity', monthly_payment, NULL),
    ('days_birth', -floor(age * 365.25e0), NULL),
    ('days_employed', -floor(years_employed * 365.25e0), NULL),
    ('bureau_debt_credit_ratio', debt_ratio / 100, NULL),
    ('late_payment_rate', late_payment_rate / 100, NULL),
    ('code_gender', NULL, gender),
    ('organization_type', NULL, organization_type),
    ('name_education_type', NULL, name_education_type)
]::STRUCT(feature VARCHAR, number DOUBLE, text VARCHAR)[], max_depth := 2)
FROM valid_requests JOIN match_request_categories USING (request_id)
