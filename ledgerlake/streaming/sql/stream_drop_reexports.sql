-- The raw rows that no other export had delivered before.
SELECT raw_id, source_file, first_value(raw_id) OVER arrivals AS first_raw_id
FROM bronze_transactions
WINDOW arrivals AS (
    PARTITION BY
        datum, konto, typ_av_transaktion, vardepapper_beskrivning, antal, kurs, belopp, transaktionsvaluta, courtage,
        valutakurs, instrumentvaluta, isin, resultat
    ORDER BY loaded_at, raw_id
)
QUALIFY source_file IS NOT DISTINCT FROM first_value(source_file) OVER arrivals
