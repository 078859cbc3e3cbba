-- The three instruments on which each account gained most and the three on which it lost most, per currency.
-- The side's total is an aggregate rather than a window, so the ranking can drop all but three rows before its shuffle.
WITH totals AS (
    SELECT
        coalesce(account, 'Unknown') AS account,
        coalesce(transaction_currency, 'Unknown') AS currency,
        isin,
        count(*) AS closed_count,
        sum(result) AS result_total
    FROM {fact_trades}
    WHERE result IS NOT NULL AND isin IS NOT NULL
    GROUP BY ALL
),
sided AS (
    SELECT *, if(result_total > 0, 'best', 'worst') AS side
    FROM totals
    WHERE result_total != 0
),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY account, currency, side ORDER BY abs(result_total) DESC, isin) AS place
    FROM sided
),
sides AS (
    SELECT account, currency, side, sum(result_total) AS side_total
    FROM sided
    GROUP BY ALL
)
SELECT
    account,
    currency,
    side,
    place,
    isin,
    closed_count,
    result_total,
    cast(result_total AS double) / cast(side_total AS double) AS side_share
FROM placed
JOIN sides USING (account, currency, side)
WHERE place <= 3
