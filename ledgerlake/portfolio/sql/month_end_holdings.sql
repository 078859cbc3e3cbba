-- The stored snapshots of every account's holdings at each month end.
WITH dated AS (FROM $trades WHERE isin IS NOT NULL AND transaction_date IS NOT NULL),
month_ends AS (
    SELECT
        last_day(
            unnest(generate_series(date_trunc('month', min(transaction_date)), max(transaction_date), INTERVAL 1 MONTH))
        ) AS month_end
    FROM dated
),
held AS (
    SELECT account, isin, month_end, sum(change)::BIGINT AS held_quantity
    FROM dated
    JOIN month_ends ON transaction_date <= month_end
    WHERE account IS NOT NULL
    GROUP BY ALL
),
closes AS (
    SELECT isin, transaction_date, arg_max(price, stg_transaction_id) AS last_price
    FROM dated
    WHERE price > 0
    GROUP BY ALL
)
SELECT held.*, last_price, held_quantity * last_price AS market_value
FROM held
ASOF LEFT JOIN closes ON closes.isin = held.isin AND transaction_date <= month_end
WHERE held_quantity != 0
