-- Each account's deepest fall in cumulative realised result.
WITH levels AS (
    SELECT *, sum(result) OVER (PARTITION BY account, transaction_currency ORDER BY transaction_date) AS level
    FROM $daily_results
),
peaks AS (
    SELECT
        *,
        greatest(max(level) OVER (PARTITION BY account, transaction_currency ORDER BY transaction_date), 0) AS peak
    FROM levels
),
troughs AS (
    FROM peaks
    QUALIFY row_number() OVER (
        PARTITION BY account, transaction_currency ORDER BY peak - level DESC, transaction_date
    ) = 1
)
SELECT
    t.account,
    t.transaction_currency,
    t.peak - t.level AS max_drawdown,
    max(l.transaction_date) FILTER (
        t.peak > t.level AND l.transaction_date < t.transaction_date AND l.level = t.peak
    ) AS peak_date,
    max(t.transaction_date) FILTER (t.peak > t.level) AS trough_date,
    min(l.transaction_date) FILTER (
        t.peak > t.level AND l.transaction_date > t.transaction_date AND l.level >= t.peak
    ) AS recovery_date,
    arg_max(l.level, l.transaction_date) AS final_result
FROM troughs t
JOIN levels l ON l.account = t.account AND l.transaction_currency IS NOT DISTINCT FROM t.transaction_currency
GROUP BY 1, 2, 3
