-- Count, mean, spread and exact quartiles of every numeric feature, engineered ones included.
-- uses: feature_cells
SELECT feature AS column_name, count(number) AS n_values, avg(number) AS mean_value,
       stddev_samp(number) AS std_value, min(number) AS min_value, quantile_cont(number, 0.25) AS q1,
       median(number) AS median_value, quantile_cont(number, 0.75) AS q3, max(number) AS max_value
FROM feature_cells WHERE is_numeric GROUP BY feature
