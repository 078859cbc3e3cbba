-- The bookings that arrived long after their account's history had moved on.
WITH compared AS (
    SELECT
        stg_transaction_id, account, transaction_date,
        max(transaction_date) OVER (
            PARTITION BY account ORDER BY epoch_us(loaded_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS known_until
    FROM stg_transactions
    WHERE account IS NOT NULL AND transaction_date IS NOT NULL
)
SELECT *, known_until - transaction_date AS days_late FROM compared WHERE days_late > 30
