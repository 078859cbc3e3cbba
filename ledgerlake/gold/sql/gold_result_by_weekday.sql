-- Activity and result per account and weekday.
WITH days AS (
    SELECT account, currency, transaction_date, count(*) AS trades, sum(result) AS result
    FROM $labelled_trades
    WHERE transaction_date IS NOT NULL
    GROUP BY ALL
),
calendar AS (
    SELECT
        account,
        currency,
        unnest(generate_series(min(transaction_date), max(transaction_date), INTERVAL 1 DAY))::DATE AS transaction_date
    FROM days
    GROUP BY account, currency
),
weekdays AS (
    SELECT account, currency, unnest(generate_series(1, 7)) AS iso_weekday
    FROM (SELECT DISTINCT account, currency FROM days)
)
SELECT
    account, currency, iso_weekday,
    count(transaction_date) AS calendar_days,
    count(trades) AS active_days,
    count(*) FILTER (result > 0) AS winning_days,
    coalesce(sum(trades), 0)::BIGINT AS trade_count,
    coalesce(sum(result), 0) AS result_total,
    result_total::DOUBLE / nullif(calendar_days, 0) AS result_per_day
FROM weekdays
LEFT JOIN (
    SELECT *, isodow(transaction_date) AS iso_weekday
    FROM calendar
    LEFT JOIN days USING (account, currency, transaction_date)
) USING (account, currency, iso_weekday)
GROUP BY account, currency, iso_weekday
