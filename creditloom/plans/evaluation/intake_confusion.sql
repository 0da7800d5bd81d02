-- The intake model's confusion matrix at every fifth percent from 10 to 85.
-- uses: intake_scores
SELECT threshold_pct,
       count(*) FILTER (target = 0 AND probability < threshold_pct / 100) AS tn,
       count(*) FILTER (target = 0 AND probability >= threshold_pct / 100) AS fp,
       count(*) FILTER (target = 1 AND probability < threshold_pct / 100) AS fn,
       count(*) FILTER (target = 1 AND probability >= threshold_pct / 100) AS tp
FROM (SELECT *, unnest(range(10, 90, 5))::INT AS threshold_pct FROM intake_scores) GROUP BY threshold_pct
