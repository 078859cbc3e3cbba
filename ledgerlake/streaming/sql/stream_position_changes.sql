-- The trades that opened, closed or reversed a position.
WITH positions AS (
    SELECT
        *,
        (sum(change) OVER (PARTITION BY account, isin ORDER BY loaded_at, stg_transaction_id))::BIGINT AS position_after
    FROM $trades
    WHERE account IS NOT NULL AND isin IS NOT NULL AND quantity IS NOT NULL
)
SELECT
    stg_transaction_id, account, isin,
    position_after - change AS position_before,
    position_after,
    CASE WHEN position_before = 0 THEN 'opened' WHEN position_after = 0 THEN 'closed' ELSE 'reversed' END AS change_kind
FROM positions
WHERE sign(position_before) != sign(position_after)
