-- The groups of security codes that shared names link together.
WITH RECURSIVE usage AS (
    SELECT DISTINCT isin, nullif(trim(upper(instrument_name), ' '), '') AS name_key
    FROM stg_transactions
    WHERE isin IS NOT NULL
),
reach(isin, other) AS (
    SELECT isin, isin FROM usage
    UNION
    SELECT reach.isin, b.isin FROM reach JOIN usage a ON a.isin = reach.other JOIN usage b ON b.name_key = a.name_key
)
SELECT
    reach.isin,
    min(other) AS group_isin,
    count(DISTINCT other) AS group_size,
    count(DISTINCT name_key) AS group_names
FROM reach
JOIN usage ON usage.isin = reach.other
GROUP BY reach.isin
