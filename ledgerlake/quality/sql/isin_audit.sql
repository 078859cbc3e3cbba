-- Format, check digit and conflicting names or currencies of every staged security code.
WITH codes AS (
    SELECT
        isin,
        count(*) AS row_count,
        count(DISTINCT instrument_name) AS name_count,
        count(DISTINCT instrument_currency) AS currency_count,
        reverse(
            array_to_string(
                [if(c BETWEEN 'A' AND 'Z', (ascii(c) - 55)::VARCHAR, c) FOR c IN string_split(isin, '')], ''
            )
        ) AS digits
    FROM stg_transactions
    WHERE isin IS NOT NULL
    GROUP BY isin
)
SELECT
    isin,
    CASE
        WHEN NOT regexp_full_match(isin, '[A-Z]{2}[A-Z0-9]{9}[0-9]') THEN 'bad_format'
        WHEN list_sum([
            if(place % 2 = 0, [0, 2, 4, 6, 8, 1, 3, 5, 7, 9][digits[place]::INT + 1], digits[place]::INT)
            FOR place IN generate_series(1, length(digits))
        ]) % 10 = 0 THEN 'valid'
        ELSE 'bad_check_digit'
    END AS status,
    row_count, name_count, currency_count,
    (SELECT count(*) FROM dim_instrument d WHERE d.isin = codes.isin) AS dimension_rows
FROM codes
