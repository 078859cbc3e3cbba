-- Daily exchange rates, recovered from the raw rows.
WITH quotes AS (
    SELECT
        upper(trim(instrumentvaluta, ' ')) AS from_currency,
        upper(trim(transaktionsvaluta, ' ')) AS to_currency,
        try_cast(regexp_extract(trim(datum, ' '), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AS DATE) AS rate_date,
        try_cast(replace(
            regexp_extract(replace(replace(valutakurs, ' ', ''), chr(160), ''), '^[0-9]+([.,][0-9]+)?$'), ',', '.'
        ) AS DECIMAL(20, 6)) AS rate
    FROM bronze_transactions
)
SELECT
    from_currency, to_currency, rate_date,
    count(*) AS quote_count,
    min(rate) AS low_rate,
    max(rate) AS high_rate,
    median(rate::DECIMAL(13, 7)) AS median_rate
FROM quotes
WHERE regexp_full_match(from_currency, '[A-Z]{3}')
    AND regexp_full_match(to_currency, '[A-Z]{3}')
    AND from_currency != to_currency
    AND year(rate_date) > 0 AND rate > 0 AND rate < 1000000
GROUP BY ALL
