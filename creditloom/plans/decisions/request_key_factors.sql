-- Say whether each valid request's two scores, debt and payment record speak for or against it.
-- uses: valid_requests
SELECT request_id, factor, factor_value,
       CASE factor
           WHEN 'debt_ratio' THEN if(factor_value > 40, 'adverse', if(factor_value < 20, 'favourable', 'moderate'))
           WHEN 'late_payment_rate'
               THEN if(factor_value > 20, 'adverse', if(factor_value < 5, 'favourable', 'moderate'))
           ELSE if(factor_value < 600, 'adverse', if(factor_value >= 750, 'favourable', 'moderate'))
       END AS assessment
FROM valid_requests UNPIVOT (factor_value FOR factor IN (ext_source_2, ext_source_3, debt_ratio, late_payment_rate))
