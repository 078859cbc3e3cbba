-- Trades, turnover, fees and realised result per instrument.
SELECT
    instrument_id, currency, instrument_name,
    count(*) FILTER (transaction_type = 'Köp') AS buy_count,
    count(*) FILTER (transaction_type = 'Sälj') AS sell_count,
    coalesce(sum(abs(amount)), 0) AS turnover,
    coalesce(sum(fee), 0) AS fee_total,
    coalesce(sum(result), 0) AS result_total,
    min(transaction_date) AS first_trade_date,
    max(transaction_date) AS last_trade_date
FROM $labelled_trades
GROUP BY ALL
