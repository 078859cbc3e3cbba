-- Commissions against turnover per account and month, months without trades included.
WITH dated AS (
    SELECT *, date_trunc('month', transaction_date)::DATE AS month_start
    FROM $labelled_trades
    WHERE transaction_date IS NOT NULL
),
months AS (
    SELECT
        account,
        currency,
        unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start
    FROM dated
    GROUP BY account, currency
),
totals AS (
    SELECT
        account, currency, month_start,
        count(stg_transaction_id) AS trade_count,
        coalesce(sum(fee), 0) AS fee_total,
        coalesce(sum(abs(amount)), 0) AS turnover
    FROM months
    LEFT JOIN dated USING (account, currency, month_start)
    GROUP BY ALL
)
SELECT
    *,
    fee_total::DOUBLE / nullif(turnover, 0) AS fee_share,
    sum(fee_total) OVER (PARTITION BY account, currency ORDER BY month_start) AS fees_to_date
FROM totals
