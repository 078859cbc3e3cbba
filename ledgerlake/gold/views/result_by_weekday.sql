-- Activity and result per weekday, against how often that weekday occurred between an account's first and last trade.
WITH days AS (
    SELECT
        coalesce(account, 'Unknown') AS account,
        coalesce(transaction_currency, 'Unknown') AS currency,
        transaction_date,
        count(*) AS trade_count,
        sum(result) AS result
    FROM {fact_trades}
    WHERE transaction_date IS NOT NULL
    GROUP BY ALL
),
weekdays AS (
    SELECT
        account,
        currency,
        weekday(transaction_date) + 1 AS iso_weekday,
        min(transaction_date) AS first_day,
        max(transaction_date) AS last_day,
        named_struct(
            'active_days', count(*),
            'winning_days', count_if(result > 0),
            'trade_count', sum(trade_count),
            'result_total', sum(result)
        ) AS totals
    FROM days
    GROUP BY ALL
),
accounts AS (
    SELECT
        account,
        currency,
        weekday(min(first_day)) + 1 AS first_weekday,
        datediff(max(last_day), min(first_day)) + 1 AS span_days,
        map_from_entries(collect_list(struct(iso_weekday, totals))) AS by_weekday
    FROM weekdays
    GROUP BY ALL
),
all_weekdays AS (
    SELECT
        account,
        currency,
        iso_weekday,
        cast((span_days + 6 - pmod(iso_weekday - first_weekday, 7)) DIV 7 AS int) AS calendar_days,
        try_element_at(by_weekday, iso_weekday) AS totals
    FROM accounts
    LATERAL VIEW explode(sequence(1, 7)) AS iso_weekday
)
SELECT
    account,
    currency,
    iso_weekday,
    calendar_days,
    cast(coalesce(totals.active_days, 0) AS int) AS active_days,
    cast(coalesce(totals.winning_days, 0) AS int) AS winning_days,
    coalesce(totals.trade_count, 0) AS trade_count,
    cast(coalesce(totals.result_total, 0) AS decimal(20, 2)) AS result_total,
    try_divide(cast(coalesce(totals.result_total, 0) AS double), calendar_days) AS result_per_day
FROM all_weekdays
