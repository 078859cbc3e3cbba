-- The stored history of each instrument's name.
WITH daily AS (
    SELECT isin, transaction_date, instrument_name
    FROM stg_transactions
    WHERE isin IS NOT NULL AND transaction_date IS NOT NULL AND instrument_name IS NOT NULL
    GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY isin, transaction_date ORDER BY count(*) DESC, instrument_name) = 1
),
islands AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY isin ORDER BY transaction_date)
            - row_number() OVER (PARTITION BY isin, instrument_name ORDER BY transaction_date) AS island
    FROM daily
),
versions AS (
    SELECT isin, instrument_name, min(transaction_date) AS valid_from, count(*) AS days_seen
    FROM islands
    GROUP BY isin, instrument_name, island
)
SELECT
    isin,
    row_number() OVER history AS version_no,
    instrument_name,
    valid_from,
    lead(valid_from) OVER history - 1 AS valid_to,
    lead(valid_from) OVER history IS NULL AS is_current,
    days_seen
FROM versions
WINDOW history AS (PARTITION BY isin ORDER BY valid_from)
