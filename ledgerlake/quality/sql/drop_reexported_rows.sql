-- Store staging without the copies that overlapping exports brought, and list the kept rows.
WITH numbered AS (
    SELECT
        *,
        dense_rank() OVER (ORDER BY
            transaction_date, account, transaction_type, instrument_name, quantity,
            price, amount, transaction_currency, fee,
            instrument_currency, isin, result
        ) AS content
    FROM stg_transactions
),
occurrences AS (
    SELECT *, row_number() OVER (PARTITION BY content, source_file ORDER BY stg_transaction_id) AS occurrence_no
    FROM numbered
)
SELECT
    stg_transaction_id, source_file, account, transaction_date, amount, occurrence_no,
    count(*) OVER (PARTITION BY content, occurrence_no) - 1 AS copies_dropped
FROM occurrences
QUALIFY row_number() OVER (PARTITION BY content, occurrence_no ORDER BY loaded_at, stg_transaction_id) = 1
