-- Count every numeric feature's values in equal-width bins.
-- uses: feature_cells
WITH ranges AS (
    SELECT feature, if(min(number) = max(number), 0.5, 0) AS pad, min(number) - pad AS lo, max(number) + pad AS hi
    FROM feature_cells WHERE number IS NOT NULL GROUP BY feature
), counts AS (
    SELECT feature, least(floor(40 * (number - lo) / (hi - lo)), 39)::INT AS bin_no, count(*) AS n
    FROM feature_cells JOIN ranges USING (feature) WHERE number IS NOT NULL GROUP BY ALL
)
SELECT feature, bin_no, lo + bin_no * (hi - lo) / 40 AS bin_low, lo + (bin_no + 1) * (hi - lo) / 40 AS bin_high,
       coalesce(n, 0) AS n_values
FROM (SELECT *, unnest(range(40))::INT AS bin_no FROM ranges) LEFT JOIN counts USING (feature, bin_no)
