-- Count, mean, spread and exact quartiles of every numeric column of applications and outside credits.
-- uses: raw_columns, raw_cells
SELECT table_name, column_name, count(number) AS n_values, avg(number) AS mean_value,
       stddev_samp(number) AS std_value, min(number) AS min_value, quantile_cont(number, 0.25) AS q1,
       median(number) AS median_value, quantile_cont(number, 0.75) AS q3, max(number) AS max_value
FROM raw_columns LEFT JOIN raw_cells USING (table_name, column_name, kind)
WHERE table_name IN ('application_train', 'bureau') AND kind <> 'text'
GROUP BY ALL
