-- Whether an account does better on day trades or on what it holds for weeks, months or years.
SELECT
    account,
    CASE
        WHEN holding_days = 0 THEN 'same_day'
        WHEN holding_days <= 7 THEN 'week'
        WHEN holding_days <= 31 THEN 'month'
        WHEN holding_days <= 365 THEN 'year'
        ELSE 'longer'
    END AS holding_period,
    count(*) AS trip_count,
    avg((net_amount > 0)::INT) AS win_rate,
    avg(holding_days) AS mean_days,
    sum(net_amount) AS net_amount
FROM $round_trips
WHERE close_date IS NOT NULL
GROUP BY ALL
