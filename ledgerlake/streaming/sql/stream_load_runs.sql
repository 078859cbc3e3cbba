-- The runs in which bronze was loaded.
WITH arrivals AS (
    SELECT *, loaded_at - lag(loaded_at) OVER (ORDER BY loaded_at) > INTERVAL 30 MINUTE AS starts
    FROM bronze_transactions
)
SELECT
    min(loaded_at) AS run_start,
    max(loaded_at) AS run_end,
    count(*) AS row_count,
    count(DISTINCT source_file) AS file_count,
    count(*) - count(source_file) AS unnamed_rows
FROM (SELECT *, count(*) FILTER (starts) OVER (ORDER BY loaded_at) AS run_no FROM arrivals)
GROUP BY run_no
