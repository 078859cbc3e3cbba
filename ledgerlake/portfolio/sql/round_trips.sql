-- Each account's trading in an instrument, cut into trips from flat to flat.
WITH positions AS (
    SELECT *, sum(change) OVER history AS position, row_number() OVER history AS row_no
    FROM $movements
    WINDOW history AS (PARTITION BY account, isin ORDER BY transaction_date, change < 0, stg_transaction_id)
),
numbered AS (
    SELECT
        *,
        1 + count(*) FILTER (position = 0) OVER (
            PARTITION BY account, isin ORDER BY row_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS trip_no
    FROM positions
)
SELECT
    account, isin, trip_no,
    min(transaction_date) AS open_date,
    if(arg_max(position, row_no) = 0, max(transaction_date), NULL) AS close_date,
    close_date - open_date AS holding_days,
    count(*) AS trade_count,
    max(abs(position))::BIGINT AS peak_quantity,
    coalesce(sum(amount), 0) AS net_amount,
    coalesce(holding_days = 0, false) AS is_day_trade
FROM numbered
GROUP BY account, isin, trip_no
