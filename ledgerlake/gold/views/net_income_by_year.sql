-- What each account made in a year, per currency: realised result, dividends and interest, less tax and charges.
-- Amounts keep their stored signs. Commissions are not deducted, since trade amounts are booked after the fee.
WITH items AS (
    SELECT account, transaction_currency, transaction_date, 'result' AS kind, result AS amount
    FROM {fact_trades}
    UNION ALL
    SELECT account, transaction_currency, transaction_date, transaction_type, amount
    FROM {fact_cash_movements}
    WHERE transaction_type IN ('{dividend}', '{interest}', '{tax}', '{charge}')
)
SELECT
    coalesce(account, 'Unknown') AS account,
    coalesce(transaction_currency, 'Unknown') AS currency,
    year(transaction_date) AS income_year,
    coalesce(sum(amount) FILTER (WHERE kind = 'result'), 0) AS result_total,
    coalesce(sum(amount) FILTER (WHERE kind = '{dividend}'), 0) AS dividends,
    coalesce(sum(amount) FILTER (WHERE kind = '{interest}'), 0) AS interest,
    coalesce(sum(amount) FILTER (WHERE kind = '{tax}'), 0) AS tax,
    coalesce(sum(amount) FILTER (WHERE kind = '{charge}'), 0) AS charges,
    sum(amount) AS net_income
FROM items
WHERE amount IS NOT NULL AND transaction_date IS NOT NULL
GROUP BY ALL
