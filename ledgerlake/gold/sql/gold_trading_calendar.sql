-- Trades, active accounts, wins and losses of every calendar day, quiet days included.
SELECT
    calendar_date, iso_year, iso_week, iso_weekday, is_weekend,
    count(stg_transaction_id) AS trade_count,
    count(DISTINCT account) AS account_count,
    count(*) FILTER (result > 0) AS win_count,
    count(*) FILTER (result < 0) AS loss_count
FROM $build_dim_date
LEFT JOIN $trades ON transaction_date = calendar_date
GROUP BY ALL
