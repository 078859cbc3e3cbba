-- Every traded name against every rule, and whether the rule wins its attribute.
SELECT
    *,
    row_number() OVER (
        PARTITION BY instrument_name, target_attribute ORDER BY rule_priority NULLS LAST, rule_id
    ) = 1 AS wins
FROM $traded_names
JOIN instrument_rules ON upper(instrument_name) LIKE name_pattern
