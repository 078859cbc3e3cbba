-- Each account's three best and three worst instruments.
WITH totals AS (
    SELECT
        account,
        currency,
        isin,
        count(*) AS closed_count,
        sum(result) AS result_total,
        if(sum(result) > 0, 'best', 'worst') AS side
    FROM $labelled_trades
    WHERE result IS NOT NULL AND isin IS NOT NULL
    GROUP BY account, currency, isin
    HAVING sum(result) != 0
)
SELECT
    account, currency, side,
    row_number() OVER (PARTITION BY account, currency, side ORDER BY abs(result_total) DESC, isin) AS place,
    isin, closed_count, result_total,
    result_total::DOUBLE / sum(result_total) OVER (PARTITION BY account, currency, side) AS side_share
FROM totals
QUALIFY place <= 3
