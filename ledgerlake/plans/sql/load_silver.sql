-- The whole silver load. Per fact table and linked instrument, the rows and amount published.
WITH staged AS (FROM $enlarged_staging),
latest AS (
    SELECT
        isin,
        first(instrument_name ORDER BY transaction_date DESC NULLS LAST, bronze_raw_id DESC, stg_transaction_id DESC)
            FILTER (instrument_name IS NOT NULL) AS staged_name
    FROM staged
    WHERE isin IS NOT NULL
    GROUP BY isin
),
names AS (
    SELECT isin, coalesce(staged_name, instrument_name) AS instrument_name
    FROM latest
    LEFT JOIN $linked_instruments USING (isin)
)
SELECT
    if(transaction_type IN ('Köp', 'Sälj'), 'fact_trades', 'fact_cash_movements') AS fact_table,
    s.isin, n.instrument_name, a.direction, a.issuer,
    count(*) AS row_count,
    coalesce(sum(amount), 0) AS amount_total
FROM staged s
LEFT JOIN names n ON n.isin = s.isin
LEFT JOIN $name_attributes a ON a.instrument_name = n.instrument_name
GROUP BY ALL
