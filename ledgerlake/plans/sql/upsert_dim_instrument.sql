-- The instrument dimension after merging in the staged instruments, with what happened to each row.
WITH latest AS (FROM $stream_instrument_upsert),
merged AS (
    SELECT
        d.instrument_id,
        d.instrument_id AS previous_id,
        d.isin,
        coalesce(l.instrument_name, d.instrument_name) AS instrument_name,
        coalesce(l.instrument_currency, d.instrument_currency) AS instrument_currency,
        if(
            coalesce(l.instrument_name, d.instrument_name) IS DISTINCT FROM d.instrument_name
                OR coalesce(l.instrument_currency, d.instrument_currency) IS DISTINCT FROM d.instrument_currency,
            'updated',
            'unchanged'
        ) AS merge_action
    FROM dim_instrument d
    LEFT JOIN latest l ON l.isin = d.isin
    UNION ALL
    SELECT
        (SELECT coalesce(max(instrument_id), 0) FROM dim_instrument) + row_number() OVER (ORDER BY isin),
        NULL, isin, instrument_name, instrument_currency, 'inserted'
    FROM latest
    ANTI JOIN dim_instrument USING (isin)
)
SELECT instrument_id, previous_id, isin, instrument_name, instrument_currency, asset, direction, issuer, merge_action
FROM merged
LEFT JOIN $name_attributes USING (instrument_name)
