SELECT account, transaction_currency, transaction_date, sum(result) AS result
FROM $trades
WHERE account IS NOT NULL AND transaction_date IS NOT NULL AND result IS NOT NULL
GROUP BY ALL
