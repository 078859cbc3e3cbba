-- The dashboard extract of all trades, as read back from its folder. In a warehouse it replaces the last one.
SELECT
    stg_transaction_id, transaction_date, trade_month,
    coalesce(strftime(transaction_date, '%G-W%V'), 'Unknown') AS trade_week,
    account,
    if(transaction_type = 'Köp', 'buy', 'sell') AS side,
    instrument_name, asset, direction, issuer, currency, amount, fee, result,
    coalesce(['loss', 'flat', 'win'][sign(result) + 2], 'none') AS outcome
FROM $labelled_trades
