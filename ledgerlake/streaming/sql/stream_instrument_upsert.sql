-- Each instrument's latest name and trading span.
SELECT
    isin,
    first(instrument_name ORDER BY recency DESC) FILTER (instrument_name IS NOT NULL) AS instrument_name,
    first(instrument_currency ORDER BY recency DESC) FILTER (instrument_currency IS NOT NULL) AS instrument_currency,
    min(transaction_date) AS first_date,
    max(transaction_date) AS last_date,
    count(*) AS row_count
FROM (
    SELECT *, row_number() OVER (ORDER BY transaction_date NULLS FIRST, bronze_raw_id, stg_transaction_id) AS recency
    FROM stg_transactions
)
WHERE isin IS NOT NULL
GROUP BY isin
