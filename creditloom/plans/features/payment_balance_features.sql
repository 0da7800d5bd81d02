-- Combine repayments, point-of-sale loans and cards per payer.
-- uses: installment_features, pos_features, card_features
SELECT * FROM installment_features LEFT JOIN pos_features USING (sk_id_curr) LEFT JOIN card_features USING (sk_id_curr)
