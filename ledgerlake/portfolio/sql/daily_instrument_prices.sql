-- Daily volume, price range and volume-weighted price of each instrument.
WITH days AS (
    SELECT
        isin, transaction_date,
        count(*) AS trade_count,
        sum(units)::BIGINT AS volume,
        sum(change)::BIGINT AS net_bought,
        min(price) AS low_price,
        max(price) AS high_price,
        sum(units * price)::DOUBLE / sum(units) AS average_price
    FROM $trades
    WHERE isin IS NOT NULL AND transaction_date IS NOT NULL AND price > 0 AND units > 0
    GROUP BY ALL
)
SELECT
    *,
    lag(transaction_date) OVER history AS previous_date,
    average_price / lag(average_price) OVER history AS price_ratio
FROM days
WINDOW history AS (PARTITION BY isin ORDER BY transaction_date)
