-- Rank contract types, genders and income types by their default rate. Unknown gender gets no row.
SELECT segment_column, segment_value, count(*) AS n_applications, sum(target)::BIGINT AS n_defaults,
       100 * n_defaults / n_applications AS default_rate_pct,
       row_number() OVER (PARTITION BY segment_column ORDER BY default_rate_pct DESC, segment_value)::INT AS risk_rank
FROM application_train UNPIVOT (segment_value FOR segment_column IN (name_contract_type, code_gender, name_income_type))
WHERE segment_column <> 'code_gender' OR segment_value <> 'XNA'
GROUP BY segment_column, segment_value
