"""Tests for instrument naming rules and rule suggestions."""

from collections import Counter
from itertools import product

from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from ledgerlake.instruments import classification, queries
from ledgerlake.schema import BUY, RULES
from ledgerlake.specification import load_specification_sql
from tests.support import (
    assert_same_rows,
    make_df,
    collect_rows,
    run_sql,
    staged,
    write_snapshot,
)


def test_suggestions_match_specification_sql(spark, snapshot):
    expected = run_sql(snapshot, load_specification_sql("suggest_naming_rules"))
    assert_same_rows(queries.suggest_naming_rules(spark, snapshot), expected)


def test_suggested_rules_match_reported_counts_and_map_typos_to_existing_assets(
    spark, tmp_path
):
    names = [
        "BULL OLJA X2",
        "bear olja x3",
        "MINI L OLJA 7",
        "BULL KFFE X2",
        "BULL TE X2",
        "KAFFE",
        "BULL 5% X2",
    ]
    trades = staged(
        *({"transaction_type": BUY, "instrument_name": name} for name in names)
    )
    rules = [
        {
            "rule_id": 0,
            "target_attribute": "asset",
            "name_pattern": "%KAFFE%",
            "assigned_value": "KAFFE",
        }
    ]
    snapshot_dir = write_snapshot(
        tmp_path, stg_transactions=trades, instrument_rules=rules
    )
    suggestions = collect_rows(queries.suggest_naming_rules(spark, snapshot_dir))
    actual = {
        row["name_pattern"]: (
            row["assigned_value"],
            row["is_new_asset"],
            row["name_count"],
        )
        for row in suggestions
    }
    assert actual == {
        "% OLJA %": ("OLJA", True, 3),
        "% KFFE %": ("KAFFE", False, 1),
        "% TE %": ("TE", True, 1),
    }
    assert_same_rows(
        suggestions,
        run_sql(snapshot_dir, load_specification_sql("suggest_naming_rules")),
    )

    rules += [row | {"rule_id": rule_id} for rule_id, row in enumerate(suggestions, 1)]
    snapshot_dir = write_snapshot(
        tmp_path, stg_transactions=trades, instrument_rules=rules
    )
    asset_counts = Counter(
        row["asset"]
        for row in collect_rows(
            queries.classify_instruments_by_rules(spark, snapshot_dir)
        )
    )
    assert asset_counts == {"OLJA": 3, "KAFFE": 2, "TE": 1, None: 1}
    assert queries.suggest_naming_rules(spark, snapshot_dir).isEmpty()


def test_matches_are_unchanged_above_compiled_rule_limit(spark, snapshot, monkeypatch):
    monkeypatch.setattr(classification, "MAX_COMPILED_RULES", 3)
    expected = run_sql(snapshot, load_specification_sql("rule_coverage_report"))
    assert_same_rows(queries.rule_coverage_report(spark, snapshot), expected)


def collect_rule_matches(
    spark, names: list[str], patterns: list[str]
) -> list[tuple[str, str]]:
    names_df = make_df(
        spark,
        {"instrument_name": "string"},
        [{"instrument_name": name} for name in names],
    )
    rules_df = make_df(
        spark,
        RULES.types,
        [
            {"rule_id": rule_id, "name_pattern": pattern}
            for rule_id, pattern in enumerate(patterns)
        ],
    )
    matches = collect_rows(classification.match_rules(names_df, rules_df))
    return sorted((row["instrument_name"], patterns[row["rule_id"]]) for row in matches)


def test_shared_rule_prefix_does_not_add_candidate_pairs(spark, monkeypatch):
    assets = [
        f"NORDIX {index}" for index in range(classification.MAX_COMPILED_RULES + 1)
    ]
    names = [f"BULL {asset} X2" for asset in assets]
    patterns = [f"% {asset} %" for asset in assets]
    # Stub the final LIKE filter to always pass, so the result contains every candidate pair.
    monkeypatch.setattr(F, "like", lambda name, pattern: lit(True))
    assert collect_rule_matches(spark, names, patterns) == sorted(zip(names, patterns))


def test_anchor_join_preserves_matches_with_spaces_and_wildcards(spark, monkeypatch):
    names = [
        "".join(chars) for length in range(6) for chars in product("AB ", repeat=length)
    ]
    patterns = [
        "".join(chars)
        for length in range(4)
        for chars in product("A %_", repeat=length)
    ]
    patterns += ["% A %", "% A B %", "%A B A%", "A  B%", "% AB", "_ A B", "%B  A %"]
    compiled_matches = collect_rule_matches(spark, names, patterns)
    monkeypatch.setattr(classification, "MAX_COMPILED_RULES", 0)
    assert collect_rule_matches(spark, names, patterns) == compiled_matches
