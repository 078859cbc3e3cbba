-- Commissions against turnover per account, currency and month, with zeros for the months between trades.
WITH traded AS (
    SELECT
        coalesce(account, 'Unknown') AS account,
        coalesce(transaction_currency, 'Unknown') AS currency,
        trunc(transaction_date, 'month') AS month_start,
        count(*) AS trade_count,
        coalesce(sum(fee), 0) AS fee_total,
        coalesce(sum(abs(amount)), 0) AS turnover
    FROM {fact_trades}
    WHERE transaction_date IS NOT NULL
    GROUP BY ALL
),
spans AS (
    SELECT
        *,
        sum(fee_total) OVER history AS fees_to_date,
        coalesce(cast(months_between(lead(month_start) OVER history, month_start) AS int), 1) AS months
    FROM traded
    WINDOW history AS (PARTITION BY account, currency ORDER BY month_start)
)
SELECT
    account,
    currency,
    add_months(month_start, step) AS month_start,
    if(step = 0, trade_count, 0) AS trade_count,
    if(step = 0, fee_total, 0) AS fee_total,
    if(step = 0, turnover, 0) AS turnover,
    if(step = 0, try_divide(cast(fee_total AS double), cast(turnover AS double)), NULL) AS fee_share,
    cast(fees_to_date AS decimal(20, 2)) AS fees_to_date
FROM spans
LATERAL VIEW explode(sequence(0, months - 1)) AS step
