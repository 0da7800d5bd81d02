-- The outside credits after the delivery.
-- uses: ingest_bureau_csv
SELECT *, false AS is_delivered FROM bureau UNION ALL SELECT *, true FROM ingest_bureau_csv
