-- The training applications with null for NaN and infinities.
SELECT CASE WHEN typeof(COLUMNS(*)) <> 'DOUBLE' OR isfinite(TRY_CAST(COLUMNS(*) AS DOUBLE)) THEN COLUMNS(*) END
FROM application_train
