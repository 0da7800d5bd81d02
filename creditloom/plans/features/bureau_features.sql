-- Roll outside credits up to one checked row per applicant.
-- uses: stored_credits AS credits, credit_totals
SELECT * FROM credit_totals
