-- The group of each value in model_inputs.
SELECT id, feature,
       CASE WHEN text IS NOT NULL THEN 'text:' || text WHEN number IS NULL THEN 'missing' WHEN number = hi THEN 'bin:9'
            ELSE 'bin:' || floor(10 * (number - lo) / (hi - lo))::INT END AS value_group
FROM model_inputs
JOIN (SELECT feature, min(number) AS lo, max(number) AS hi FROM model_inputs GROUP BY ALL) USING (feature)
