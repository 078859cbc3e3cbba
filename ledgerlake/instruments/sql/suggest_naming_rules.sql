-- New asset rules for the certificates that no rule covers, with the names and trades that each would classify.
WITH unruled AS (
    SELECT named.*
    FROM $classify_instrument_names named
    JOIN $classify_instruments_by_rules ruled USING (instrument_name)
    WHERE ruled.asset_rule_id IS NULL
),
spellings AS (
    SELECT DISTINCT
        asset,
        (
            SELECT min(assigned_value)
            FROM instrument_rules
            WHERE target_attribute = 'asset' AND list_bool_or([
                assigned_value[:kept] = asset[:kept] AND (
                    assigned_value[kept + 2:] IN (asset[kept + 1:], asset[kept + 2:])
                    OR assigned_value[kept + 1:] = asset[kept + 2:]
                )
                FOR kept IN range(length(asset) + 1)
            ])
        ) AS known_asset
    FROM unruled
    WHERE direction IS NOT NULL
        AND contains(upper(instrument_name), ' ' || asset || ' ')
        AND NOT regexp_matches(asset, '[%_]')
)
SELECT
    'asset' AS target_attribute,
    '% ' || spellings.asset || ' %' AS name_pattern,
    coalesce(known_asset, spellings.asset) AS assigned_value,
    known_asset IS NULL AS is_new_asset,
    count(*) AS name_count,
    sum(trade_count)::BIGINT AS trade_count,
    min(instrument_name) AS example_name
FROM spellings
JOIN unruled ON contains(upper(instrument_name), ' ' || spellings.asset || ' ')
GROUP BY ALL
