-- Realised result per month, bull or bear direction, issuer and currency.
-- Trades are summed per instrument and month before they meet the dimension, so a much traded one weighs no more.
WITH months AS (
    SELECT
        isin,
        trunc(transaction_date, 'month') AS month_start,
        transaction_currency,
        count(*) AS trade_count,
        count_if(result > 0) AS win_count,
        count_if(result < 0) AS loss_count,
        sum(result) AS result,
        sum(fee) AS fee
    FROM {fact_trades}
    GROUP BY ALL
),
instruments AS (
    SELECT isin, min_by(direction, instrument_id) AS direction, min_by(issuer, instrument_id) AS issuer
    FROM {dim_instrument}
    GROUP BY isin
)
SELECT
    coalesce(left(cast(month_start AS string), 7), 'Unknown') AS trade_month,
    coalesce(direction, 'Unknown') AS direction,
    coalesce(issuer, 'Unknown') AS issuer,
    coalesce(transaction_currency, 'Unknown') AS currency,
    sum(trade_count) AS trade_count,
    sum(win_count) AS win_count,
    sum(loss_count) AS loss_count,
    cast(coalesce(sum(result), 0) AS decimal(20, 2)) AS result_total,
    cast(coalesce(sum(fee), 0) AS decimal(20, 2)) AS fee_total
FROM months
LEFT JOIN instruments USING (isin)
GROUP BY ALL
