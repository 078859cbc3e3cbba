-- Every booking's amount and result in SEK.
SELECT
    stg_transaction_id,
    rate_date,
    if(transaction_currency = 'SEK', 1, median_rate)::DECIMAL(13, 7) AS sek_rate,
    round(amount::DECIMAL(20, 2) * sek_rate, 2) AS amount_sek,
    round(result::DECIMAL(20, 2) * sek_rate, 2) AS result_sek
FROM stg_transactions
ASOF LEFT JOIN (FROM $daily_exchange_rates WHERE to_currency = 'SEK')
    ON from_currency = transaction_currency
    AND rate_date <= transaction_date
