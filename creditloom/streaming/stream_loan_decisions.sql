-- Decide loan requests as they arrive, once each, and quarantine the invalid ones.
-- uses: decide_loan_requests, valid_requests
SELECT request_id, make_timestamp(epoch_us(submitted_at)) AS submitted_at, probability, decision, risk_band
FROM decide_loan_requests JOIN valid_requests USING (request_id)
