-- The outside credits before the delivery.
SELECT * FROM bureau
