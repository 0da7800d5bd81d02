-- Each intake score once per segment that its applicant belongs to.
-- uses: intake_scores
SELECT {'segment_column': name, 'segment_value': value} AS grp, target, probability AS score
FROM (SELECT *, 'all' AS "all" FROM intake_scores)
UNPIVOT (value FOR name IN ("all", name_contract_type, code_gender, name_income_type))
