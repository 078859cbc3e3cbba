-- Asset, direction and issuer of every name in the tables, word by word.
WITH names AS (
    SELECT instrument_name FROM stg_transactions
    UNION SELECT instrument_name FROM dim_instrument
    UNION SELECT trim(vardepapper_beskrivning, ' ') FROM bronze_transactions
),
split AS (
    SELECT instrument_name, [word FOR word IN string_split(upper(instrument_name), ' ') IF word != ''] AS words
    FROM names
),
ends AS (
    SELECT
        *,
        CASE WHEN words[1] IN ('BULL', 'BEAR') THEN words[1] END AS direction,
        CASE WHEN words[-1] IN ('VQX', 'NRV', 'TLK') THEN words[-1] END AS issuer
    FROM split
)
SELECT
    instrument_name,
    nullif(array_to_string([
        word FOR word IN words[1 + (direction IS NOT NULL)::INT : len(words) - (issuer IS NOT NULL)::INT]
        IF NOT regexp_full_match(word, 'X[0-9]+')
    ], ' '), '') AS asset,
    direction,
    issuer
FROM ends
