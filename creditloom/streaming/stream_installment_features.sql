-- Keep each applicant's repayment features up to date as payments arrive.
-- uses: installment_features
SELECT * FROM installment_features
