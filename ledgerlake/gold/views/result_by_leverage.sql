-- How each account fared in bull and bear certificates by leverage, the 5 of 'X5'. It is null where a name has none.
WITH totals AS (
    SELECT
        coalesce(account, 'Unknown') AS account,
        coalesce(transaction_currency, 'Unknown') AS currency,
        isin,
        count(*) AS trade_count,
        count(result) AS closed_count,
        count_if(result > 0) AS win_count,
        sum(result) AS result,
        sum(fee) AS fee
    FROM {fact_trades}
    GROUP BY ALL
),
instruments AS (
    SELECT isin, min_by(direction, instrument_id) AS direction, min_by(instrument_name, instrument_id) AS name
    FROM {dim_instrument}
    WHERE isin IS NOT NULL
    GROUP BY isin
),
certificates AS (
    SELECT isin, direction, try_cast(regexp_extract(upper(name), '{leverage}', 1) AS int) AS leverage
    FROM instruments
    WHERE direction IS NOT NULL
)
SELECT
    account,
    currency,
    direction,
    leverage,
    sum(trade_count) AS trade_count,
    sum(closed_count) AS closed_count,
    try_divide(sum(win_count), sum(closed_count)) AS win_rate,
    cast(coalesce(sum(result), 0) AS decimal(20, 2)) AS result_total,
    cast(coalesce(sum(fee), 0) AS decimal(20, 2)) AS fee_total
FROM totals t
-- Null-safe, so that both sides are shuffled anew and the partition of a widely held certificate can be split.
JOIN certificates c ON c.isin <=> t.isin
GROUP BY ALL
