-- The hundred most traded names whose asset no rule gives.
WITH names AS (
    SELECT
        instrument_name,
        count(*) AS trade_count,
        count(DISTINCT account) AS account_count,
        max(transaction_date) AS last_trade_date
    FROM $trades
    JOIN $classify_instruments_by_rules USING (instrument_name)
    WHERE asset IS NULL
    GROUP BY instrument_name
)
SELECT
    row_number() OVER ranking AS backlog_rank,
    *,
    sum(trade_count) OVER ranking / sum(trade_count) OVER () AS cumulative_share
FROM names
WINDOW ranking AS (ORDER BY trade_count DESC, instrument_name)
QUALIFY backlog_rank <= 100
