-- Recovery drill: the silver load fails between its two facts, and a start without new files completes it.
WITH staged AS (SELECT *, coalesce(transaction_type IN ('Köp', 'Sälj'), false) AS is_trade FROM $enlarged_staging),
untouched AS (
    SELECT 'stg_transactions' AS table_name, count(*) AS row_count, coalesce(sum(amount), 0) AS amount_total
    FROM stg_transactions
    UNION ALL SELECT 'dim_instrument', count(*), NULL FROM dim_instrument
    UNION ALL SELECT 'fact_trades', 0, 0
    UNION ALL SELECT 'fact_cash_movements', 0, 0
)
SELECT unnest(['before', 'failed']) AS phase, * FROM untouched
UNION ALL SELECT 'restarted', 'stg_transactions', count(*), coalesce(sum(amount), 0) FROM staged
UNION ALL SELECT 'restarted', 'fact_trades', count(*), coalesce(sum(amount), 0) FROM staged WHERE is_trade
UNION ALL SELECT 'restarted', 'fact_cash_movements', count(*), coalesce(sum(amount), 0) FROM staged WHERE NOT is_trade
UNION ALL
SELECT 'restarted', 'dim_instrument', count(DISTINCT isin) + (SELECT count(*) FROM dim_instrument), NULL
FROM staged
ANTI JOIN dim_instrument USING (isin)
