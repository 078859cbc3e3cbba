-- Each account's result and win rate in bull and bear certificates, by their leverage.
SELECT
    coalesce(account, 'Unknown') AS account,
    coalesce(transaction_currency, 'Unknown') AS currency,
    i.direction,
    try_cast([
        word[2:] FOR word IN string_split(upper(i.instrument_name), ' ') IF regexp_full_match(word, 'X[0-9]+')
    ][1] AS INT) AS leverage,
    count(*) AS trade_count,
    count(result) AS closed_count,
    avg((result > 0)::INT) AS win_rate,
    coalesce(sum(result), 0) AS result_total,
    coalesce(sum(fee), 0) AS fee_total
FROM $trades t
JOIN $linked_instruments i USING (isin)
WHERE i.direction IS NOT NULL
GROUP BY ALL
