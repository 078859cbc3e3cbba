-- Trades as reports see them: linked to the dimension, with 'Unknown' in place of missing labels.
SELECT
    t.* EXCLUDE (account, instrument_name),
    t.account AS known_account,
    i.instrument_id,
    coalesce(t.account, 'Unknown') AS account,
    coalesce(t.transaction_currency, 'Unknown') AS currency,
    coalesce(strftime(t.transaction_date, '%Y-%m'), 'Unknown') AS trade_month,
    coalesce(i.instrument_name, 'Unknown') AS instrument_name,
    coalesce(i.asset, 'Unknown') AS asset,
    coalesce(i.direction, 'Unknown') AS direction,
    coalesce(i.issuer, 'Unknown') AS issuer
FROM $trades t
LEFT JOIN $linked_instruments i ON i.isin = t.isin
