-- Win rate, average win and loss, profit factor and extremes of each account's closed trades, per currency.
WITH totals AS (
    SELECT
        coalesce(account, 'Unknown') AS account,
        coalesce(transaction_currency, 'Unknown') AS currency,
        count(*) AS closed_count,
        count_if(result > 0) AS win_count,
        count_if(result < 0) AS loss_count,
        cast(sum(greatest(result, 0)) AS double) AS won,
        cast(sum(least(result, 0)) AS double) AS lost,
        max(result) AS best_result,
        min(result) AS worst_result,
        sum(result) AS result_total
    FROM {fact_trades}
    WHERE result IS NOT NULL
    GROUP BY ALL
)
SELECT
    account,
    currency,
    closed_count,
    win_count,
    loss_count,
    win_count / closed_count AS win_rate,
    try_divide(won, win_count) AS average_win,
    try_divide(lost, loss_count) AS average_loss,
    try_divide(won, abs(lost)) AS profit_factor,
    best_result,
    worst_result,
    result_total
FROM totals
