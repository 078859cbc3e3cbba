-- Realised result per month, bull or bear direction, issuer and currency.
SELECT
    trade_month, direction, issuer, currency,
    count(*) AS trade_count,
    count(*) FILTER (result > 0) AS win_count,
    count(*) FILTER (result < 0) AS loss_count,
    coalesce(sum(result), 0) AS result_total,
    coalesce(sum(fee), 0) AS fee_total
FROM $labelled_trades
GROUP BY ALL
