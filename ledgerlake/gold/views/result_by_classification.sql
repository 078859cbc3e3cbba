-- Trades, result and fees by the asset, direction and issuer that the dimension holds.
-- changed_count is of the trades whose instrument the rule table has classified otherwise than its name would.
WITH totals AS (
    SELECT isin, transaction_currency, count(*) AS trade_count, sum(result) AS result, sum(fee) AS fee
    FROM {fact_trades}
    GROUP BY ALL
),
instruments AS (
    SELECT
        isin,
        min_by(struct(asset, direction, issuer), instrument_id) AS stored,
        min_by(array(asset, direction, issuer) != array({named_attributes}), instrument_id) AS is_changed
    FROM {dim_instrument}
    GROUP BY isin
)
SELECT
    coalesce(stored.asset, 'Unknown') AS asset,
    coalesce(stored.direction, 'Unknown') AS direction,
    coalesce(stored.issuer, 'Unknown') AS issuer,
    coalesce(transaction_currency, 'Unknown') AS currency,
    sum(trade_count) AS trade_count,
    sum(if(is_changed, trade_count, 0)) AS changed_count,
    cast(coalesce(sum(result), 0) AS decimal(20, 2)) AS result_total,
    cast(coalesce(sum(fee), 0) AS decimal(20, 2)) AS fee_total
FROM totals
LEFT JOIN instruments USING (isin)
GROUP BY ALL
