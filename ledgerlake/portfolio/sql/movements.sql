-- The trades that move a known position on a known day.
FROM $trades WHERE account IS NOT NULL AND isin IS NOT NULL AND transaction_date IS NOT NULL AND units > 0
