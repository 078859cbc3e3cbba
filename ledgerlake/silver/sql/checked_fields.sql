-- Every checked field of the pending bronze rows, with its cleaned text and what is wrong with it, if anything.
WITH fields AS (
    SELECT raw_id, column_name, raw_value
    FROM (FROM bronze_transactions WHERE raw_id NOT IN (SELECT bronze_raw_id FROM stg_transactions))
    UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (
        datum, konto, typ_av_transaktion, vardepapper_beskrivning, antal, kurs, belopp, transaktionsvaluta, courtage,
        instrumentvaluta, isin, resultat, source_file
    ))
),
cleaned AS (
    SELECT
        *,
        column_name IN ('antal', 'kurs', 'belopp', 'courtage', 'resultat') AS is_number,
        nullif(trim(raw_value, ' '), '') AS trimmed,
        CASE
            WHEN column_name = 'source_file' THEN raw_value
            WHEN column_name IN ('transaktionsvaluta', 'instrumentvaluta', 'isin') THEN upper(trimmed)
            WHEN is_number
                THEN replace(replace(replace(replace(trimmed, ' ', ''), chr(160), ''), chr(8722), '-'), ',', '.')
            ELSE trimmed
        END AS clean
    FROM fields
)
SELECT
    raw_id,
    column_name,
    raw_value,
    clean,
    CASE
        WHEN clean IS NULL THEN CASE WHEN column_name = 'source_file' THEN 'missing' END
        WHEN column_name = 'datum' THEN
            CASE
                WHEN NOT regexp_full_match(
                    clean, '[0-9]{4}-[0-9]{2}-[0-9]{2}'
                ) OR clean LIKE '0000%' OR try_cast(clean AS DATE) IS NULL
                    THEN 'bad_date'
            END
        WHEN NOT is_number THEN
            CASE WHEN length(clean) > CASE column_name
                WHEN 'konto' THEN 50 WHEN 'typ_av_transaktion' THEN 50 WHEN 'vardepapper_beskrivning' THEN 150
                WHEN 'isin' THEN 12 WHEN 'source_file' THEN 255 ELSE 3
            END THEN 'too_long' END
        WHEN NOT regexp_full_match(clean, '-?[0-9]+(\.[0-9]+)?') THEN 'bad_number'
        WHEN column_name = 'antal' THEN
            CASE
                WHEN regexp_matches(clean, '\..*[1-9]') THEN 'not_whole'
                WHEN try_cast(clean AS INT) IS NULL THEN 'out_of_range'
            END
        WHEN coalesce(
            abs(try_cast(clean AS DECIMAL(38, 10))) >= if(column_name = 'kurs', 999999.99995, 99999999.995), true
        )
            THEN 'out_of_range'
    END AS reason
FROM cleaned
