-- The trade facts after two runs, the first of which sees the rows loaded before first_run_on.
SELECT
    stg_transaction_id,
    strftime(transaction_date, '%Y%m%d')::INT AS date_key,
    transaction_date,
    account,
    instrument_id,
    if(transaction_type = 'Köp', 'buy', 'sell') AS side,
    quantity, price, amount, fee, result, transaction_currency
FROM $trades
LEFT JOIN $linked_instruments USING (isin)
