-- Per source file, the rows that were never staged or staged twice.
WITH members AS (
    SELECT
        source_file,
        (SELECT count(*) FROM stg_transactions WHERE bronze_raw_id = raw_id) AS times,
        false AS is_orphan
    FROM bronze_transactions
    UNION ALL
    SELECT source_file, NULL, bronze_raw_id NOT IN (SELECT raw_id FROM bronze_transactions) FROM stg_transactions
)
SELECT
    source_file,
    count(times) AS bronze_rows,
    count(*) FILTER (times > 0) AS staged_rows,
    count(*) FILTER (times = 0) AS pending_rows,
    count(*) FILTER (times > 1) AS staged_twice,
    count(*) FILTER (is_orphan) AS orphan_rows,
    CASE
        WHEN bronze_rows = 0 THEN 'archived'
        WHEN staged_twice > 0 THEN 'duplicated'
        WHEN staged_rows = 0 THEN 'pending'
        WHEN pending_rows > 0 THEN 'incomplete'
        ELSE 'complete'
    END AS status
FROM members
GROUP BY source_file
