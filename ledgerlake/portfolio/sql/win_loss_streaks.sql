-- Each account's longest and current runs of wins and losses.
WITH closed AS (
    SELECT
        account, transaction_date, stg_transaction_id,
        ['loss', 'flat', 'win'][sign(result) + 2] AS outcome,
        sign(result) IS DISTINCT FROM lag(sign(result)) OVER (
            PARTITION BY account ORDER BY transaction_date, stg_transaction_id
        ) AS starts
    FROM $trades
    WHERE account IS NOT NULL AND transaction_date IS NOT NULL AND result IS NOT NULL
),
streaks AS (
    SELECT account, outcome, streak_no, count(*) AS length, min(transaction_date) AS start
    FROM (
        SELECT
            *,
            sum(starts::INT) OVER (PARTITION BY account ORDER BY transaction_date, stg_transaction_id) AS streak_no
        FROM closed
    )
    GROUP BY ALL
)
SELECT
    account,
    count(*) AS streak_count,
    coalesce(max(length) FILTER (outcome = 'win'), 0) AS longest_win,
    first(start ORDER BY length DESC, streak_no) FILTER (outcome = 'win') AS longest_win_start,
    coalesce(max(length) FILTER (outcome = 'loss'), 0) AS longest_loss,
    first(start ORDER BY length DESC, streak_no) FILTER (outcome = 'loss') AS longest_loss_start,
    arg_max(outcome, streak_no) AS current_outcome,
    arg_max(length, streak_no) AS current_length
FROM streaks
GROUP BY account
