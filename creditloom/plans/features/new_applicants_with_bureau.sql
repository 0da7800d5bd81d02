-- Give new applicants their bureau features and a count per credit type, with zero for every gap.
-- uses: bureau_features
WITH cells AS (
    SELECT * FROM (SELECT sk_id_curr, COLUMNS('^bureau_')::DOUBLE FROM bureau_features)
    UNPIVOT (number FOR feature IN (COLUMNS('^bureau_')))
    UNION ALL
    SELECT sk_id_curr, 'bureau_type_' || replace(replace(lower(credit_type), ' ', '_'), ',', ''), count(*)
    FROM bureau WHERE credit_type IS NOT NULL GROUP BY ALL
), features AS (
    SELECT column_name AS feature FROM (DESCRIBE SELECT COLUMNS('^bureau_') FROM bureau_features)
    UNION SELECT feature FROM cells
    EXCEPT SELECT 'bureau_active_ratio' FROM bureau WHERE credit_active IN ('Active', 'Closed')
           HAVING count(DISTINCT credit_active) < 2
)
SELECT sk_id_curr, feature, coalesce(number, 0) AS feature_value,
       sk_id_curr IN (SELECT sk_id_curr FROM bureau) AS has_history
FROM (SELECT sk_id_curr, unnest((SELECT list(feature) FROM features)) AS feature FROM application_test)
LEFT JOIN cells USING (sk_id_curr, feature)
