-- Monthly and year-to-date result per account and currency, beside the same figures a year earlier.
-- Each month is counted twice: in its own year, and moved one year on as the prior figure.
WITH months AS (
    SELECT
        coalesce(account, 'Unknown') AS account,
        coalesce(transaction_currency, 'Unknown') AS currency,
        trunc(transaction_date, 'month') AS month_start,
        sum(result) AS result
    FROM {fact_trades}
    WHERE result IS NOT NULL AND transaction_date IS NOT NULL
    GROUP BY ALL
),
both_years AS (
    SELECT
        account,
        currency,
        add_months(month_start, 12 * years_on) AS month_start,
        max(result) FILTER (WHERE years_on = 0) AS month_result,
        max(result) FILTER (WHERE years_on = 1) AS prior_month_result
    FROM months
    LATERAL VIEW explode(array(0, 1)) AS years_on
    GROUP BY ALL
),
to_date AS (
    SELECT
        account,
        currency,
        month_start,
        month_result,
        cast(sum(month_result) OVER this_year AS decimal(20, 2)) AS ytd_result,
        prior_month_result,
        cast(sum(prior_month_result) OVER this_year AS decimal(20, 2)) AS prior_ytd_result
    FROM both_years
    WINDOW this_year AS (PARTITION BY account, currency, year(month_start) ORDER BY month_start)
)
SELECT *, ytd_result - prior_ytd_result AS ytd_change
FROM to_date
WHERE month_result IS NOT NULL
