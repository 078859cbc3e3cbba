-- The buys and sells of staging, with the units that each adds to its position.
SELECT
    *,
    abs(coalesce(quantity, 0)::BIGINT) AS units,
    abs(coalesce(quantity, 0)::BIGINT) * CASE transaction_type WHEN 'Köp' THEN 1 ELSE -1 END AS change
FROM stg_transactions
WHERE transaction_type IN ('Köp', 'Sälj')
