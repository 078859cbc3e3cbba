-- Trades by the attributes that the rule table gives to the merged dimension, and how many the rules changed.
WITH merged AS (
    FROM $upsert_dim_instrument
    QUALIFY row_number() OVER (PARTITION BY isin ORDER BY instrument_id) = 1
),
winners AS (
    SELECT instrument_id, target_attribute, [assigned_value] AS assigned
    FROM merged
    JOIN instrument_rules ON upper(instrument_name) LIKE name_pattern
    QUALIFY row_number() OVER (
        PARTITION BY instrument_id, target_attribute ORDER BY rule_priority NULLS LAST, rule_id
    ) = 1
),
ruled AS (
    SELECT
        isin,
        [asset, direction, issuer] AS derived,
        coalesce(any_value(assigned) FILTER (target_attribute = 'asset'), [asset])
        || coalesce(any_value(assigned) FILTER (target_attribute = 'direction'), [direction])
        || coalesce(any_value(assigned) FILTER (target_attribute = 'issuer'), [issuer]) AS final
    FROM merged
    LEFT JOIN winners USING (instrument_id)
    GROUP BY isin, asset, direction, issuer
)
SELECT
    coalesce(final[1], 'Unknown') AS asset,
    coalesce(final[2], 'Unknown') AS direction,
    coalesce(final[3], 'Unknown') AS issuer,
    coalesce(transaction_currency, 'Unknown') AS currency,
    count(*) AS trade_count,
    count(*) FILTER (final IS DISTINCT FROM derived) AS changed_count,
    coalesce(sum(result), 0) AS result_total,
    coalesce(sum(fee), 0) AS fee_total
FROM $trades
LEFT JOIN ruled USING (isin)
GROUP BY ALL
