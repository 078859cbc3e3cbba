-- All accounts ranked by yearly realised result.
WITH totals AS (
    SELECT year(transaction_date) AS trade_year, currency, account, sum(result) AS result_total
    FROM $labelled_trades
    WHERE result IS NOT NULL AND known_account IS NOT NULL AND transaction_date IS NOT NULL
    GROUP BY ALL
),
ranked AS (
    SELECT
        *,
        count(*) OVER field AS account_count,
        rank() OVER (field ORDER BY result_total DESC) AS result_rank,
        (rank() OVER (field ORDER BY result_total) - 1) / count(*) OVER field AS share_beaten
    FROM totals
    WINDOW field AS (PARTITION BY trade_year, currency)
)
SELECT r.*, p.result_rank AS previous_rank
FROM ranked r
LEFT JOIN ranked p ON p.account = r.account AND p.currency = r.currency AND p.trade_year = r.trade_year - 1
