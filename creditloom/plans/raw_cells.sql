-- Every cell of the application and history tables as a finite number or a text, with its applicant.
-- uses: raw_columns
SELECT table_name, id, column_name, column_no, kind,
       CASE WHEN kind <> 'text' AND isfinite(TRY_CAST(cell AS DOUBLE)) THEN cell::DOUBLE END AS number,
       CASE WHEN kind = 'text' THEN cell END AS text
FROM (
    SELECT 'application_train' AS table_name, *
    FROM (SELECT sk_id_curr AS id, COLUMNS(*)::VARCHAR FROM application_train)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE id)))
    UNION ALL
    SELECT 'application_test' AS table_name, *
    FROM (SELECT sk_id_curr AS id, COLUMNS(*)::VARCHAR FROM application_test)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE id)))
    UNION ALL
    SELECT 'bureau' AS table_name, *
    FROM (SELECT sk_id_curr AS id, COLUMNS(*)::VARCHAR FROM bureau)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE id)))
    UNION ALL
    SELECT 'previous_application' AS table_name, *
    FROM (SELECT sk_id_curr AS id, COLUMNS(*)::VARCHAR FROM previous_application)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE id)))
    UNION ALL
    SELECT 'installments_payments' AS table_name, *
    FROM (SELECT sk_id_curr AS id, COLUMNS(*)::VARCHAR FROM installments_payments)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE id)))
    UNION ALL
    SELECT 'pos_cash_balance' AS table_name, *
    FROM (SELECT sk_id_curr AS id, COLUMNS(*)::VARCHAR FROM pos_cash_balance)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE id)))
    UNION ALL
    SELECT 'credit_card_balance' AS table_name, *
    FROM (SELECT sk_id_curr AS id, COLUMNS(*)::VARCHAR FROM credit_card_balance)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE id)))
)
JOIN raw_columns USING (table_name, column_name)
