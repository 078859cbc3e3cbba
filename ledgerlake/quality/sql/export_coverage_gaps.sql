-- Stretches of over a month in an account's history that no export covers.
WITH spans AS (
    SELECT account, source_file, min(transaction_date) AS first_day, max(transaction_date) AS last_day
    FROM stg_transactions
    WHERE account IS NOT NULL AND transaction_date IS NOT NULL
    GROUP BY ALL
),
covered AS (
    SELECT DISTINCT account, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS day FROM spans
),
gaps AS (
    SELECT account, day AS day_before, lead(day) OVER (PARTITION BY account ORDER BY day) AS day_after FROM covered
)
SELECT
    account,
    day_before + 1 AS gap_start,
    day_after - 1 AS gap_end,
    day_after - day_before - 1 AS gap_days,
    (SELECT min(source_file) FROM spans s WHERE s.account = g.account AND last_day = day_before) AS file_before,
    (SELECT min(source_file) FROM spans s WHERE s.account = g.account AND first_day = day_after) AS file_after
FROM gaps g
WHERE day_after - day_before - 1 >= 31
