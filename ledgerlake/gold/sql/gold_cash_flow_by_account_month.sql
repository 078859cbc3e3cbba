-- Deposits, withdrawals, dividends and other cash movements per account and month.
SELECT
    coalesce(account, 'Unknown') AS account,
    coalesce(transaction_currency, 'Unknown') AS currency,
    coalesce(strftime(transaction_date, '%Y-%m'), 'Unknown') AS cash_month,
    count(*) AS movement_count,
    coalesce(sum(amount) FILTER (transaction_type = 'Insättning'), 0) AS deposits,
    coalesce(sum(amount) FILTER (transaction_type = 'Uttag'), 0) AS withdrawals,
    coalesce(sum(amount) FILTER (transaction_type = 'Utdelning'), 0) AS dividends,
    coalesce(sum(amount), 0) - deposits - withdrawals - dividends AS other_amount,
    coalesce(sum(amount), 0) AS net_amount
FROM stg_transactions
WHERE coalesce(transaction_type, '') NOT IN ('Köp', 'Sälj')
GROUP BY 1, 2, 3
