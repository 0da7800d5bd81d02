-- One row on whether the training applications are fit for analysis: shape, key, label and gaps.
-- uses: table_overview
SELECT max(n_rows) AS n_rows, count(*)::INT AS n_columns,
       count_if(kind = 'integer')::INT AS n_integer_columns,
       count_if(kind = 'float')::INT AS n_float_columns,
       count_if(kind = 'text')::INT AS n_text_columns,
       (SELECT count(DISTINCT sk_id_curr) FROM application_train) AS n_distinct_keys,
       (SELECT count(DISTINCT sk_id_curr) = count(*) FROM application_train) AS key_is_unique,
       (SELECT avg(target) FROM application_train) AS default_share,
       sum(n_rows - n_present)::BIGINT AS n_missing_cells,
       avg(100 * (n_rows - n_present) / n_rows) AS mean_missing_pct,
       max(100 * (n_rows - n_present) / n_rows) AS max_missing_pct
FROM table_overview WHERE table_name = 'application_train'
