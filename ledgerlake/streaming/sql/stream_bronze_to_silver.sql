-- Where each bronze row that was not yet staged ends up: in the trade facts, the cash facts or the rejects.
SELECT
    bronze_raw_id AS raw_id,
    if(transaction_type IN ('Köp', 'Sälj'), 'fact_trades', 'fact_cash_movements') AS destination,
    transaction_date, account, quantity, amount, instrument_id
FROM $stage_bronze_rows
LEFT JOIN $linked_instruments USING (isin)
UNION ALL BY NAME
SELECT DISTINCT raw_id, 'rejects' AS destination FROM $quarantine_bronze_rows
