-- All accounts ranked by yearly realised result, per currency, with the rank of the year before.
-- One year and currency can hold nearly all accounts, so no window spans them. Equal totals are counted together,
-- totals are ranked within bands one percent wide, and the few thousand bands are ranked against each other.
WITH totals AS (
    SELECT
        year(transaction_date) AS trade_year,
        coalesce(transaction_currency, 'Unknown') AS currency,
        account,
        sum(result) AS result_total
    FROM {fact_trades}
    WHERE result IS NOT NULL AND account IS NOT NULL AND transaction_date IS NOT NULL
    GROUP BY ALL
),
levels AS (
    SELECT
        trade_year,
        currency,
        result_total,
        cast(sign(result_total) * ceil(100 * log1p(abs(result_total))) AS int) AS band,
        count(*) AS tied
    FROM totals
    GROUP BY ALL
),
bands AS (
    SELECT
        trade_year,
        currency,
        band,
        sum(sum(tied)) OVER (PARTITION BY trade_year, currency) AS account_count,
        sum(sum(tied)) OVER (PARTITION BY trade_year, currency ORDER BY band DESC) - sum(tied) AS in_higher_bands
    FROM levels
    GROUP BY trade_year, currency, band
),
within_bands AS (
    SELECT
        *,
        sum(tied) OVER (PARTITION BY trade_year, currency, band ORDER BY result_total DESC) - tied AS higher_in_band
    FROM levels
),
standings AS (
    SELECT trade_year, currency, result_total, account_count, tied, in_higher_bands + higher_in_band AS higher
    FROM within_bands
    JOIN bands USING (trade_year, currency, band)
),
ranked AS (
    SELECT
        trade_year,
        currency,
        account,
        result_total,
        account_count,
        higher + 1 AS result_rank,
        (account_count - higher - tied) / account_count AS share_beaten
    FROM totals
    JOIN standings USING (trade_year, currency, result_total)
)
SELECT
    *,
    max(result_rank) OVER (
        PARTITION BY account, currency ORDER BY trade_year RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING
    ) AS previous_rank
FROM ranked
