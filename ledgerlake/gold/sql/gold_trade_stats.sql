-- Each account's win rate, average win and loss, profit factor and extreme trades.
SELECT
    account, currency,
    count(*) AS closed_count,
    count(*) FILTER (result > 0) AS win_count,
    count(*) FILTER (result < 0) AS loss_count,
    win_count / closed_count AS win_rate,
    avg(result) FILTER (result > 0) AS average_win,
    avg(result) FILTER (result < 0) AS average_loss,
    coalesce(sum(result) FILTER (result > 0), 0)::DOUBLE / -sum(result) FILTER (result < 0) AS profit_factor,
    max(result) AS best_result,
    min(result) AS worst_result,
    sum(result) AS result_total
FROM $labelled_trades
WHERE result IS NOT NULL
GROUP BY account, currency
