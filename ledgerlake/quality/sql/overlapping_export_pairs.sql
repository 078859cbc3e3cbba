-- The pairs of loaded exports that hold the same bookings.
WITH holdings AS (
    SELECT
        source_file,
        to_json([
            datum, konto, typ_av_transaktion, vardepapper_beskrivning, antal,
            kurs, belopp, transaktionsvaluta, courtage,
            valutakurs, instrumentvaluta, isin, resultat
        ])::VARCHAR AS content,
        count(*) AS copies,
        sum(count(*)) OVER (PARTITION BY source_file)::BIGINT AS file_rows
    FROM bronze_transactions
    WHERE source_file IS NOT NULL
    GROUP BY 1, 2
)
SELECT
    a.source_file AS file_a,
    b.source_file AS file_b,
    sum(least(a.copies, b.copies))::BIGINT AS shared_rows,
    a.file_rows AS rows_a,
    b.file_rows AS rows_b,
    ['overlapping', 'contained', 'identical'][
        1 + (shared_rows = rows_a)::INT + (shared_rows = rows_b)::INT
    ] AS overlap_kind
FROM holdings a
JOIN holdings b ON a.content = b.content AND a.source_file < b.source_file
GROUP BY 1, 2, 4, 5
