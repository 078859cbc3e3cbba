-- Per month of the extended date dimension, the days that were added and the bookings that they had left uncovered.
WITH earlier AS (
    SELECT year(min(transaction_date)) AS first_year, year(max(transaction_date)) AS last_year
    FROM stg_transactions
    WHERE loaded_at < '2024-01-01'
),
booked AS (
    SELECT
        transaction_date AS calendar_date,
        count(*) AS bookings,
        count(*) FILTER (transaction_type IN ('Köp', 'Sälj')) AS trades
    FROM stg_transactions
    GROUP BY ALL
),
days AS (
    SELECT *, NOT EXISTS (FROM earlier WHERE calendar_year BETWEEN first_year AND last_year) AS is_added
    FROM $build_dim_date
    LEFT JOIN booked USING (calendar_date)
)
SELECT
    date_trunc('month', calendar_date)::DATE AS month_start,
    count(*)::INT AS day_count,
    count_if(is_added)::INT AS added_days,
    coalesce(sum(trades), 0)::BIGINT AS trade_count,
    coalesce(sum(bookings - trades), 0)::BIGINT AS cash_count,
    coalesce(sum(bookings) FILTER (is_added), 0)::BIGINT AS uncovered_count
FROM days
GROUP BY ALL
