-- A profile of every raw text column.
WITH columns AS (
    SELECT unnest([
        'datum', 'konto', 'typ_av_transaktion', 'vardepapper_beskrivning',
        'antal', 'kurs', 'belopp', 'transaktionsvaluta',
        'courtage', 'valutakurs', 'instrumentvaluta', 'isin', 'resultat'
    ]) AS column_name
),
fields AS (
    SELECT column_name, text, count(*) OVER (PARTITION BY column_name, text) AS copies
    FROM (
        UNPIVOT bronze_transactions
            ON COLUMNS(* EXCLUDE (raw_id, source_file, loaded_at)) INTO NAME column_name VALUE text
    )
)
SELECT
    column_name,
    (SELECT count(*) FROM bronze_transactions) AS row_count,
    (SELECT count(*) FROM bronze_transactions) - count(text) AS null_count,
    count(*) FILTER (trim(text, ' ') = '') AS blank_count,
    count(*) FILTER (trim(text, ' ') != '' AND (text LIKE ' %' OR text LIKE '% ')) AS padded_count,
    count(DISTINCT text) AS distinct_count,
    max(length(text)) AS max_length,
    first(text ORDER BY copies DESC, text) AS top_value,
    max(copies) AS top_count
FROM columns
LEFT JOIN fields USING (column_name)
GROUP BY column_name
