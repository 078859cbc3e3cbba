-- Each account's cash balance over time.
WITH days AS (
    SELECT
        account, transaction_currency, transaction_date,
        sum(greatest(amount, 0)) AS inflow,
        sum(least(amount, 0)) AS outflow,
        sum(sum(amount)) OVER (PARTITION BY account, transaction_currency ORDER BY transaction_date) AS balance
    FROM stg_transactions
    WHERE account IS NOT NULL AND transaction_date IS NOT NULL AND amount IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT *, min(balance) OVER history AS lowest_balance, lead(transaction_date) OVER history - 1 AS valid_to
FROM days
WINDOW history AS (PARTITION BY account, transaction_currency ORDER BY transaction_date)
