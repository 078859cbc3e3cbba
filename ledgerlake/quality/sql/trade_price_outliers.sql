-- Trades priced far from what the instrument traded at that month.
WITH compared AS (
    SELECT
        stg_transaction_id,
        isin,
        price,
        median(price::DECIMAL(11, 5)) OVER peers AS median_price,
        count(*) OVER peers AS peer_count
    FROM $trades
    WHERE isin IS NOT NULL AND transaction_date IS NOT NULL AND price > 0
    WINDOW peers AS (PARTITION BY isin, date_trunc('month', transaction_date))
)
SELECT *, if(price > median_price, 'high', 'low') AS finding
FROM compared
WHERE peer_count >= 3 AND (price > 5 * median_price OR 5 * price < median_price)
