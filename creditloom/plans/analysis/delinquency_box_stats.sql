-- Compare arrears between repaid and defaulted applicants by quartiles, whiskers and outliers.
-- uses: feature_cells
WITH arrears AS (
    SELECT * FROM feature_cells WHERE regexp_matches(feature, 'dpd|overdue')
    QUALIFY dense_rank() OVER (ORDER BY column_no) <= 5 AND number IS NOT NULL
), boxes AS (
    SELECT feature, target, quantile_cont(number, 0.25) AS q1, median(number) AS median_value,
           quantile_cont(number, 0.75) AS q3, q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence
    FROM arrears GROUP BY feature, target
)
SELECT feature, target, count(*) AS n_values, q1, median_value, q3,
       least(min(number) FILTER (number >= low_fence), q1) AS whisker_low,
       greatest(max(number) FILTER (number <= high_fence), q3) AS whisker_high,
       count(*) FILTER (number NOT BETWEEN low_fence AND high_fence) AS n_outliers
FROM arrears JOIN boxes USING (feature, target) GROUP BY feature, target, q1, median_value, q3
