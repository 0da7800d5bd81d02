-- Number each text column's values in code point order, with gaps counting as the text 'Missing'.
-- uses: application_cells
PIVOT (
    SELECT id AS sk_id_curr, feature,
           (dense_rank() OVER (PARTITION BY feature ORDER BY coalesce(text, 'Missing')) - 1)::INT AS code
    FROM application_cells WHERE is_known AND kind = 'text'
) ON feature IN (
    name_contract_type, code_gender, name_income_type, name_education_type, name_family_status,
    occupation_type, organization_type, wall_material
) USING max(code)
