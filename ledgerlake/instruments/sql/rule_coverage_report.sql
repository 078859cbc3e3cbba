-- The names and trades that each rule matches and wins.
SELECT
    rule_id,
    count(wins) AS names_matched,
    count(*) FILTER (wins) AS names_won,
    coalesce(sum(trade_count) FILTER (wins), 0)::BIGINT AS trades_won,
    CASE WHEN names_matched = 0 THEN 'unused' WHEN names_won = 0 THEN 'shadowed' ELSE 'active' END AS status
FROM instrument_rules
LEFT JOIN $rule_matches USING (rule_id)
GROUP BY rule_id
