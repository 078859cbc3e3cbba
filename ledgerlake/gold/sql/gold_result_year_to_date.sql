-- Monthly and year-to-date result per account, beside the year before.
WITH months AS (
    SELECT account, currency, date_trunc('month', transaction_date)::DATE AS month_start, sum(result) AS result
    FROM $labelled_trades
    WHERE result IS NOT NULL AND transaction_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    m.account, m.currency, m.month_start,
    m.result AS month_result,
    sum(o.result) FILTER (year(o.month_start) = year(m.month_start)) AS ytd_result,
    sum(o.result) FILTER (o.month_start = m.month_start - INTERVAL 1 YEAR) AS prior_month_result,
    sum(o.result) FILTER (year(o.month_start) = year(m.month_start) - 1) AS prior_ytd_result,
    ytd_result - prior_ytd_result AS ytd_change
FROM months m
JOIN months o ON o.account = m.account AND o.currency = m.currency AND month(o.month_start) <= month(m.month_start)
GROUP BY 1, 2, 3, 4
