-- Trades, turnover, fees and realised result per instrument and currency. Unlinked trades form one group.
WITH totals AS (
    SELECT
        isin,
        coalesce(transaction_currency, 'Unknown') AS currency,
        count_if(side = 'buy') AS buy_count,
        count_if(side = 'sell') AS sell_count,
        sum(abs(amount)) AS turnover,
        sum(fee) AS fee,
        sum(result) AS result,
        min(transaction_date) AS first_trade_date,
        max(transaction_date) AS last_trade_date
    FROM {fact_trades}
    GROUP BY ALL
),
instruments AS (
    SELECT isin, min(instrument_id) AS instrument_id, min_by(instrument_name, instrument_id) AS instrument_name
    FROM {dim_instrument}
    GROUP BY isin
)
SELECT
    instrument_id,
    currency,
    coalesce(instrument_name, 'Unknown') AS instrument_name,
    sum(buy_count) AS buy_count,
    sum(sell_count) AS sell_count,
    cast(coalesce(sum(turnover), 0) AS decimal(20, 2)) AS turnover,
    cast(coalesce(sum(fee), 0) AS decimal(20, 2)) AS fee_total,
    cast(coalesce(sum(result), 0) AS decimal(20, 2)) AS result_total,
    min(first_trade_date) AS first_trade_date,
    max(last_trade_date) AS last_trade_date
FROM totals
LEFT JOIN instruments USING (isin)
GROUP BY ALL
