-- Show how the key features move the full model's risk across their range, split by a second feature.
-- uses: full_inputs AS model_inputs, model_attributions, value_groups
WITH pairs AS (
    SELECT sk_id_curr AS id,
           unnest(['name_contract_type', 'ext_source_2', 'days_birth', 'amt_credit', 'organization_type']) AS feature,
           unnest(['amt_annuity', 'bureau_debt_credit_ratio', 'code_gender', 'amt_annuity', 'ext_source_2']) AS partner
    FROM application_train
)
SELECT feature, coalesce(value_group, 'missing') AS value_group, coalesce(other_group, 'missing') AS partner_group,
       partner, count(*) AS n_applicants, coalesce(avg(attribution), 0) AS mean_attribution
FROM pairs
LEFT JOIN model_attributions USING (id, feature)
LEFT JOIN value_groups USING (id, feature)
LEFT JOIN (SELECT id, feature AS partner, value_group AS other_group FROM value_groups) USING (id, partner)
GROUP BY 1, 2, 3, 4
