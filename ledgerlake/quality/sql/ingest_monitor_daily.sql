-- Files, rows and lateness of the loads, day by day.
WITH days AS (
    SELECT unnest(generate_series(min(loaded_at::DATE), max(loaded_at::DATE), INTERVAL 1 DAY))::DATE AS load_date
    FROM stg_transactions
)
SELECT
    load_date,
    count(DISTINCT source_file) AS file_count,
    count(loaded_at) AS row_count,
    median((load_date - transaction_date)::DOUBLE) AS median_lag,
    max(load_date - transaction_date) AS max_lag,
    avg(count(loaded_at)) OVER (ORDER BY load_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS prior_week_mean
FROM days
LEFT JOIN stg_transactions ON loaded_at::DATE = load_date
GROUP BY load_date
