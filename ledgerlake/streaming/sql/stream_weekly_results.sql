-- Weekly result and fee totals per account, revised for late rows.
SELECT
    account, transaction_currency,
    date_trunc('week', transaction_date)::DATE AS week_start,
    count(*) AS trade_count,
    count(*) FILTER (result > 0) AS win_count,
    coalesce(sum(abs(amount)), 0) AS turnover,
    coalesce(sum(result), 0) AS result_total,
    coalesce(sum(fee), 0) AS fee_total,
    max(loaded_at) AS last_loaded_at
FROM $trades
WHERE transaction_date IS NOT NULL
GROUP BY ALL
