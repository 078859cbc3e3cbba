-- The rows that the staging step adds: pending bronze rows, cleaned, typed and numbered.
WITH accepted AS (
    SELECT raw_id, map(list(column_name), list(clean)) AS field
    FROM $checked_fields
    GROUP BY raw_id
    HAVING count(reason) = 0
)
SELECT
    (
        SELECT coalesce(max(stg_transaction_id), 0) FROM stg_transactions
    ) + row_number() OVER (ORDER BY raw_id) AS stg_transaction_id,
    raw_id AS bronze_raw_id,
    field['datum']::DATE AS transaction_date,
    field['konto'] AS account,
    field['typ_av_transaktion'] AS transaction_type,
    field['vardepapper_beskrivning'] AS instrument_name,
    field['antal']::INT AS quantity,
    field['kurs']::DECIMAL(10, 4) AS price,
    field['belopp']::DECIMAL(10, 2) AS amount,
    field['transaktionsvaluta'] AS transaction_currency,
    field['courtage']::DECIMAL(10, 2) AS fee,
    field['instrumentvaluta'] AS instrument_currency,
    field['isin'] AS isin,
    field['resultat']::DECIMAL(10, 2) AS result,
    source_file,
    make_timestamp((epoch_us(loaded_at) + 500) // 1000 * 1000) AS loaded_at
FROM accepted
JOIN bronze_transactions USING (raw_id)
