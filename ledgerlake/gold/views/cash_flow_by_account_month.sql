-- Deposits, withdrawals, dividends and all other cash movements per account, currency and month.
SELECT
    coalesce(account, 'Unknown') AS account,
    coalesce(transaction_currency, 'Unknown') AS currency,
    coalesce(left(cast(transaction_date AS string), 7), 'Unknown') AS cash_month,
    count(*) AS movement_count,
    coalesce(sum(amount) FILTER (WHERE transaction_type = '{deposit}'), 0) AS deposits,
    coalesce(sum(amount) FILTER (WHERE transaction_type = '{withdrawal}'), 0) AS withdrawals,
    coalesce(sum(amount) FILTER (WHERE transaction_type = '{dividend}'), 0) AS dividends,
    coalesce(
        sum(amount) FILTER (WHERE coalesce(transaction_type, '') NOT IN ('{deposit}', '{withdrawal}', '{dividend}')), 0
    ) AS other_amount,
    coalesce(sum(amount), 0) AS net_amount
FROM {fact_cash_movements}
GROUP BY ALL
