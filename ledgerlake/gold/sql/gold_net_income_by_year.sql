-- Each account's yearly result, dividends and interest, less tax and charges.
WITH items AS (
    SELECT
        *,
        CASE
            WHEN transaction_type IN ('Köp', 'Sälj') THEN result
            WHEN transaction_type IN ('Utdelning', 'Ränta', 'Preliminärskatt', 'Avgift') THEN amount
        END AS income
    FROM stg_transactions
)
SELECT
    coalesce(account, 'Unknown') AS account,
    coalesce(transaction_currency, 'Unknown') AS currency,
    year(transaction_date)::INT AS income_year,
    sum(if(transaction_type IN ('Köp', 'Sälj'), income, 0)) AS result_total,
    sum(if(transaction_type = 'Utdelning', income, 0)) AS dividends,
    sum(if(transaction_type = 'Ränta', income, 0)) AS interest,
    sum(if(transaction_type = 'Preliminärskatt', income, 0)) AS tax,
    sum(if(transaction_type = 'Avgift', income, 0)) AS charges,
    sum(income) AS net_income
FROM items
WHERE income IS NOT NULL AND transaction_date IS NOT NULL
GROUP BY ALL
