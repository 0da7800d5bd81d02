-- Show how the intake model's default probabilities are spread over the applicants.
-- uses: intake_scores
WITH span AS (
    SELECT if(min(probability) = max(probability), 0.5, 0) AS pad, min(probability) - pad AS lo,
           max(probability) + pad AS hi
    FROM intake_scores
), bins AS (
    SELECT bin_no, lo + bin_no * (hi - lo) / 50 AS bin_low, lo + (bin_no + 1) * (hi - lo) / 50 AS bin_high
    FROM (SELECT *, unnest(range(50))::INT AS bin_no FROM span)
)
SELECT bins.*, count(probability) AS n_applicants
FROM bins LEFT JOIN intake_scores ON probability >= bin_low AND (probability < bin_high OR bin_no = 49) GROUP BY ALL
