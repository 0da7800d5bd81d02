-- Each valid request once.
-- uses: validate_loan_requests
SELECT DISTINCT loan_requests.* FROM loan_requests JOIN validate_loan_requests USING (request_id) WHERE is_valid
