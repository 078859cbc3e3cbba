-- The cash facts after two runs, the first of which sees the rows loaded before first_run_on.
SELECT
    stg_transaction_id,
    strftime(transaction_date, '%Y%m%d')::INT AS date_key,
    transaction_date,
    account,
    transaction_type,
    s.instrument_name AS description,
    instrument_id, amount, transaction_currency
FROM stg_transactions s
LEFT JOIN $linked_instruments USING (isin)
WHERE coalesce(transaction_type, '') NOT IN ('Köp', 'Sälj')
