-- What each account still holds, at the latest traded prices.
WITH held AS (
    SELECT account, isin, sum(change)::BIGINT AS held_quantity
    FROM $trades
    WHERE account IS NOT NULL AND isin IS NOT NULL
    GROUP BY ALL
),
latest AS (
    SELECT isin, price AS last_price, transaction_date AS price_date, instrument_currency AS price_currency
    FROM $trades
    WHERE price > 0 AND transaction_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY isin ORDER BY transaction_date DESC, stg_transaction_id DESC) = 1
)
SELECT *, held_quantity * last_price AS market_value FROM held LEFT JOIN latest USING (isin) WHERE held_quantity != 0
