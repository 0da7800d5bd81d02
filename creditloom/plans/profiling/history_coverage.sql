-- Show what share of the known and of the new applicants occurs in each history table.
-- uses: raw_cells
WITH sightings AS (SELECT id, list(DISTINCT table_name) AS seen_in FROM raw_cells GROUP BY id),
combinations AS (
    SELECT *, unnest(['bureau', 'previous_application', 'installments_payments', 'pos_cash_balance',
                      'credit_card_balance']) AS history_table
    FROM (SELECT unnest(['application_train', 'application_test']) AS application_table)
)
SELECT application_table, history_table, count(id) AS n_applicants,
       count(id) FILTER (list_contains(seen_in, history_table)) AS n_with_history,
       100 * n_with_history / nullif(n_applicants, 0) AS coverage_pct
FROM combinations LEFT JOIN (SELECT *, unnest(seen_in) AS application_table FROM sightings) USING (application_table)
GROUP BY application_table, history_table
