-- Each account's result, fees, win rate and breadth over the trailing 30 days.
WITH dated AS (FROM $trades WHERE account IS NOT NULL AND transaction_date IS NOT NULL)
SELECT
    d.account, d.transaction_currency, d.transaction_date,
    count(*) AS trade_count,
    count(DISTINCT isin) AS instrument_count,
    coalesce(sum(result), 0) AS result_total,
    coalesce(sum(fee), 0) AS fee_total,
    count(*) FILTER (result > 0) / nullif(count(result), 0) AS win_rate
FROM (SELECT DISTINCT account, transaction_currency, transaction_date FROM dated) d
JOIN dated t
    ON t.account = d.account
    AND t.transaction_currency IS NOT DISTINCT FROM d.transaction_currency
    AND t.transaction_date BETWEEN d.transaction_date - 29 AND d.transaction_date
GROUP BY 1, 2, 3
