-- Sales matched to purchases first in, first out.
WITH stretches AS (
    SELECT
        *,
        sum(units) OVER (
            PARTITION BY account, isin, transaction_type ORDER BY transaction_date, stg_transaction_id
        ) AS last_unit
    FROM $movements
)
SELECT
    b.stg_transaction_id AS buy_id,
    s.stg_transaction_id AS sell_id,
    b.account,
    b.isin,
    (
        least(b.last_unit, s.last_unit) - greatest(b.last_unit - b.units, s.last_unit - s.units)
    )::BIGINT AS matched_quantity,
    s.transaction_date - b.transaction_date AS holding_days,
    matched_quantity * (s.price - b.price) AS price_gain
FROM stretches b
JOIN stretches s ON s.account = b.account AND s.isin = b.isin
WHERE b.change > 0 AND s.change < 0 AND matched_quantity > 0
