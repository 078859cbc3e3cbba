-- Asset, direction and issuer of each traded name, from the table of rules.
SELECT
    instrument_name,
    max(assigned_value) FILTER (target_attribute = 'asset') AS asset,
    max(assigned_value) FILTER (target_attribute = 'direction') AS direction,
    max(assigned_value) FILTER (target_attribute = 'issuer') AS issuer,
    max(rule_id) FILTER (target_attribute = 'asset') AS asset_rule_id,
    max(rule_id) FILTER (target_attribute = 'direction') AS direction_rule_id,
    max(rule_id) FILTER (target_attribute = 'issuer') AS issuer_rule_id
FROM $traded_names
LEFT JOIN (FROM $rule_matches WHERE wins) USING (instrument_name)
GROUP BY instrument_name
