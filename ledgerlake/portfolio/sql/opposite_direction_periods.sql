-- The periods in which an account held bull and bear certificates on one asset.
WITH changes AS (
    SELECT account, isin, asset, direction, transaction_date, sum(change) AS change
    FROM $movements
    JOIN $linked_instruments USING (isin)
    WHERE asset IS NOT NULL AND direction IS NOT NULL
    GROUP BY ALL
),
stretches AS (
    SELECT
        *,
        sum(change) OVER history AS held,
        coalesce(lead(transaction_date) OVER history - 1, (SELECT max(transaction_date) FROM stg_transactions)) AS until
    FROM changes
    WINDOW history AS (PARTITION BY account, isin ORDER BY transaction_date)
),
opposed AS (
    SELECT account, asset, day
    FROM (
        SELECT *, unnest(generate_series(transaction_date, until, INTERVAL 1 DAY))::DATE AS day
        FROM stretches
        WHERE held > 0
    )
    GROUP BY ALL
    HAVING count(DISTINCT direction) = 2
)
SELECT account, asset, min(day) AS start_date, max(day) AS end_date, count(*) AS day_count
FROM (SELECT *, day - (row_number() OVER (PARTITION BY account, asset ORDER BY day))::INT AS island FROM opposed)
GROUP BY account, asset, island
