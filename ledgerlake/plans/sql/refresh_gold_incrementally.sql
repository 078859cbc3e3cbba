-- The monthly account summary, built from the rows loaded before first_build_on and refreshed with the rest.
SELECT
    account,
    transaction_currency,
    date_trunc('month', transaction_date)::DATE AS month_start,
    count(*) AS row_count,
    coalesce(sum(amount), 0) AS amount_total,
    coalesce(sum(fee), 0) AS fee_total,
    coalesce(sum(result), 0) AS result_total,
    count(DISTINCT isin) AS instrument_count,
    CASE
        WHEN max(loaded_at) < '2025-10-01' THEN 'kept'
        WHEN min(loaded_at) >= '2025-10-01' THEN 'added'
        ELSE 'updated'
    END AS refresh_state
FROM stg_transactions
WHERE transaction_date IS NOT NULL
GROUP BY ALL
