-- Every day of the date dimension with its trading over all accounts, quiet days included, for calendar charts.
-- The other views derive their periods from the date; only this one needs the days on which nothing was booked.
-- A day with trades shows even if the dimension has not been extended to it yet.
WITH days AS (
    SELECT
        transaction_date AS calendar_date,
        count(*) AS trade_count,
        count(DISTINCT account) AS account_count,
        count_if(result > 0) AS win_count,
        count_if(result < 0) AS loss_count
    FROM {fact_trades}
    WHERE transaction_date IS NOT NULL
    GROUP BY transaction_date
)
SELECT
    calendar_date,
    extract(YEAROFWEEK FROM calendar_date) AS iso_year,
    weekofyear(calendar_date) AS iso_week,
    weekday(calendar_date) + 1 AS iso_weekday,
    weekday(calendar_date) >= 5 AS is_weekend,
    coalesce(trade_count, 0) AS trade_count,
    coalesce(account_count, 0) AS account_count,
    coalesce(win_count, 0) AS win_count,
    coalesce(loss_count, 0) AS loss_count
FROM {dim_date}
FULL JOIN days USING (calendar_date)
