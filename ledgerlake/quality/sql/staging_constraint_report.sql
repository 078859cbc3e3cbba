-- The outcome of each staging constraint on staged and waiting rows.
WITH candidates AS (
    SELECT
        stg_transaction_id, bronze_raw_id, account, transaction_type, instrument_name, transaction_currency,
        instrument_currency, isin, source_file, loaded_at
    FROM stg_transactions
    UNION ALL
    SELECT
        NULL, raw_id, trim(konto, ' '), trim(typ_av_transaktion, ' '), trim(vardepapper_beskrivning, ' '),
        trim(transaktionsvaluta, ' '), trim(instrumentvaluta, ' '), trim(isin, ' '), source_file, loaded_at
    FROM bronze_transactions
    ANTI JOIN stg_transactions ON bronze_raw_id = raw_id
),
verdicts AS (
    SELECT
        bronze_raw_id,
        bronze_raw_id IS NULL AS bronze_raw_id_not_null,
        source_file IS NULL AS source_file_not_null,
        loaded_at IS NULL AS loaded_at_not_null,
        count(stg_transaction_id) OVER (PARTITION BY stg_transaction_id) > 1 AS stg_transaction_id_unique,
        count(bronze_raw_id) OVER (PARTITION BY bronze_raw_id) > 1 AS bronze_raw_id_unique,
        length(account) > 50 AS account_length,
        length(transaction_type) > 50 AS transaction_type_length,
        length(instrument_name) > 150 AS instrument_name_length,
        length(transaction_currency) > 3 AS transaction_currency_length,
        length(instrument_currency) > 3 AS instrument_currency_length,
        length(isin) > 12 AS isin_length,
        length(source_file) > 255 AS source_file_length
    FROM candidates
)
SELECT
    check_name,
    (SELECT count(*) FROM candidates) AS rows_checked,
    count(*) FILTER (broken) AS violations,
    min(bronze_raw_id) FILTER (broken) AS first_raw_id,
    violations = 0 AS passed
FROM (SELECT verdicts.* FROM (SELECT 1) LEFT JOIN verdicts ON true)
UNPIVOT INCLUDE NULLS (broken FOR check_name IN (COLUMNS(* EXCLUDE (bronze_raw_id))))
GROUP BY check_name
