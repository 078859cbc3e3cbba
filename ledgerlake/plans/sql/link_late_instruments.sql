-- Facts are loaded ahead of the dimension, as a stream does, and linked later. Per instrument, the rows mended.
SELECT
    if(transaction_type IN ('Köp', 'Sälj'), 'fact_trades', 'fact_cash_movements') AS fact_table,
    isin,
    instrument_id,
    count(*) AS rows_linked
FROM stg_transactions
JOIN $upsert_dim_instrument USING (isin)
WHERE merge_action = 'inserted'
GROUP BY ALL
