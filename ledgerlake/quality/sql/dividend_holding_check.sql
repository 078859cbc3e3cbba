-- Each dividend against the holding of the day before.
SELECT
    d.stg_transaction_id,
    d.quantity AS dividend_quantity,
    coalesce(sum(t.change), 0)::BIGINT AS held_quantity,
    max(t.transaction_date) AS last_trade_date,
    CASE
        WHEN held_quantity <= 0 THEN 'not_held'
        WHEN d.quantity IS NULL THEN 'no_quantity'
        WHEN d.quantity = held_quantity THEN 'matches'
        ELSE 'differs'
    END AS status
FROM stg_transactions d
LEFT JOIN $trades t
    ON t.account = d.account
    AND t.isin = d.isin
    AND t.transaction_date < d.transaction_date
    AND t.quantity IS NOT NULL
WHERE d.transaction_type = 'Utdelning'
    AND d.account IS NOT NULL
    AND d.isin IS NOT NULL
    AND d.transaction_date IS NOT NULL
GROUP BY 1, 2
