-- The date dimension for all years that have bookings.
WITH days AS (
    SELECT unnest(generate_series(
        make_date(year(min(transaction_date)), 1, 1), make_date(year(max(transaction_date)), 12, 31), INTERVAL 1 DAY
    ))::DATE AS calendar_date
    FROM stg_transactions
)
SELECT
    strftime(calendar_date, '%Y%m%d')::INT AS date_key,
    calendar_date,
    year(calendar_date) AS calendar_year,
    quarter(calendar_date) AS calendar_quarter,
    month(calendar_date) AS calendar_month,
    monthname(calendar_date) AS month_name,
    isoyear(calendar_date) AS iso_year,
    weekofyear(calendar_date) AS iso_week,
    isodow(calendar_date) AS iso_weekday,
    isodow(calendar_date) > 5 AS is_weekend
FROM days
