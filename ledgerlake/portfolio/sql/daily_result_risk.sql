-- How much each account's daily result varies, and how bad its worst days are.
SELECT
    account, transaction_currency,
    count(*) AS day_count,
    avg(result) AS mean_result,
    stddev_samp(result) AS result_stddev,
    median(result::DECIMAL(21, 3)) AS median_result,
    list(result ORDER BY result)[(day_count + 19) // 20] AS tail_result,
    list_avg(list(result ORDER BY result)[1 : (day_count + 19) // 20]) AS tail_mean
FROM $daily_results
GROUP BY account, transaction_currency
