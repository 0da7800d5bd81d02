-- The columns of the application and history tables.
SELECT table_name, column_name, column_no::INT AS column_no,
       CASE column_type WHEN 'VARCHAR' THEN 'text' WHEN 'DOUBLE' THEN 'float' ELSE 'integer' END AS kind
FROM (
    SELECT 'application_train' AS table_name, row_number() OVER () AS column_no, *
    FROM (DESCRIBE application_train)
    UNION ALL
    SELECT 'application_test' AS table_name, row_number() OVER () AS column_no, *
    FROM (DESCRIBE application_test)
    UNION ALL
    SELECT 'bureau' AS table_name, row_number() OVER () AS column_no, *
    FROM (DESCRIBE bureau)
    UNION ALL
    SELECT 'previous_application' AS table_name, row_number() OVER () AS column_no, *
    FROM (DESCRIBE previous_application)
    UNION ALL
    SELECT 'installments_payments' AS table_name, row_number() OVER () AS column_no, *
    FROM (DESCRIBE installments_payments)
    UNION ALL
    SELECT 'pos_cash_balance' AS table_name, row_number() OVER () AS column_no, *
    FROM (DESCRIBE pos_cash_balance)
    UNION ALL
    SELECT 'credit_card_balance' AS table_name, row_number() OVER () AS column_no, *
    FROM (DESCRIBE credit_card_balance)
)
