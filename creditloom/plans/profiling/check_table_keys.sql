-- Report which tables really have one row per key. A failed check does not stop the job.
WITH tables (table_name, key_column) AS (
    VALUES ('application_train', 'sk_id_curr'), ('application_test', 'sk_id_curr'), ('bureau', 'sk_id_bureau'),
           ('previous_application', 'sk_id_prev'), ('loan_requests', 'request_id')
), keys (table_name, key, n) AS (
    SELECT 'application_train', sk_id_curr, count(*) FROM application_train GROUP BY 2
    UNION ALL SELECT 'application_test', sk_id_curr, count(*) FROM application_test GROUP BY 2
    UNION ALL SELECT 'bureau', sk_id_bureau, count(*) FROM bureau GROUP BY 2
    UNION ALL SELECT 'previous_application', sk_id_prev, count(*) FROM previous_application GROUP BY 2
    UNION ALL SELECT 'loan_requests', request_id, count(*) FROM loan_requests GROUP BY 2
)
SELECT table_name, key_column, coalesce(sum(n), 0)::BIGINT AS n_rows,
       coalesce(sum(n) FILTER (key IS NULL), 0)::BIGINT AS n_null_keys,
       count(key) AS n_distinct_keys, count(key) FILTER (n > 1) AS n_repeated_keys, n_distinct_keys = n_rows AS passed
FROM tables LEFT JOIN keys USING (table_name) GROUP BY table_name, key_column
