-- Keep running daily totals of loan requests by risk band, with late requests on their own date.
-- uses: decide_loan_requests
SELECT make_timestamp(epoch_us(submitted_at))::DATE AS request_date, coalesce(risk_band, 'Invalid') AS outcome,
       count(*) AS n_requests, sum(loan_amount) FILTER (risk_band IS NOT NULL) AS total_amount,
       avg(probability) AS mean_probability
FROM (SELECT DISTINCT * FROM loan_requests) LEFT JOIN decide_loan_requests USING (request_id) GROUP BY ALL
