-- Load delivered lines of outside credits into a typed table, and quarantine the unreadable ones.
-- uses: delivered_fields
WITH judged AS (
    SELECT *, class = 'missing' OR (column_no >= 8 AND field IN ('inf', '-inf')) AS is_gap,
           CASE WHEN is_gap THEN column_no > 1
                WHEN column_no IN (3, 4) THEN true
                WHEN column_no >= 8 THEN class <> 'text' AND isfinite(TRY_CAST(field AS DOUBLE))
                ELSE class = 'whole' END AS fits
    FROM delivered_fields WHERE line_no > 1
)
SELECT f[1]::BIGINT AS sk_id_curr, f[2]::BIGINT AS sk_id_bureau, f[3] AS credit_active, f[4] AS credit_type,
       f[5]::BIGINT AS days_credit, f[6]::BIGINT AS credit_day_overdue, f[7]::BIGINT AS cnt_credit_prolong,
       f[8]::DOUBLE AS amt_credit_sum, f[9]::DOUBLE AS amt_credit_sum_debt,
       f[10]::DOUBLE AS amt_credit_max_overdue, f[11]::DOUBLE AS amt_annuity
FROM (SELECT list(if(is_gap, NULL, field) ORDER BY column_no) AS f FROM judged GROUP BY line_id HAVING bool_and(fits))
