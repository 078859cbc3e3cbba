"""Tests for data quality audit edge cases that the snapshots do not cover."""

import re
from datetime import datetime
from itertools import combinations

from ledgerlake import session
from ledgerlake.quality import queries
from tests.support import get_query_plan, collect_rows, staged, write_snapshot


def make_bronze_rows(*rows: dict) -> list[dict]:
    return [
        {"raw_id": raw_id, "loaded_at": datetime(2025, 1, 1)} | row
        for raw_id, row in enumerate(rows, 1)
    ]


def test_staging_only_file_is_reconciled_even_without_orphans(spark, tmp_path):
    snapshot_dir = write_snapshot(
        tmp_path,
        bronze_transactions=make_bronze_rows({"source_file": "new name.csv"}),
        stg_transactions=staged({"source_file": "old name.csv"}),
    )
    result = collect_rows(queries.reconcile_bronze_staging(spark, snapshot_dir))
    assert {
        row["source_file"]: (row["status"], row["orphan_rows"]) for row in result
    } == {
        "new name.csv": ("complete", 0),
        "old name.csv": ("archived", 0),
    }


def test_each_pair_of_duplicate_exports_is_reported_once(spark, tmp_path):
    file_names = [f"{i:03}.csv" for i in range(300)]
    duplicate_rows = make_bronze_rows(
        *(
            {"source_file": name, "konto": account}
            for name in file_names
            for account in "AAB"
        )
    )
    result = collect_rows(
        queries.overlapping_export_pairs(
            spark, write_snapshot(tmp_path, bronze_transactions=duplicate_rows)
        )
    )
    assert sorted((row["file_a"], row["file_b"]) for row in result) == list(
        combinations(file_names, 2)
    )
    assert {(row["shared_rows"], row["overlap_kind"]) for row in result} == {
        (3, "identical")
    }


def test_reconciliation_scales_partitions_with_row_count_and_avoids_broadcast(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(session, "_ROWS_PER_TASK", 100)
    bronze = make_bronze_rows(*[{"source_file": "a.csv"}] * 1000)
    staging = staged(
        *({"bronze_raw_id": raw_id} for raw_id in [*range(501, 1501), 600, 1400, None])
    )
    snapshot_dir = write_snapshot(
        tmp_path, bronze_transactions=bronze, stg_transactions=staging
    )
    result = queries.reconcile_bronze_staging(spark, snapshot_dir)
    assert "Broadcast" not in get_query_plan(result) and re.search(
        r"hashpartitioning\(.*, 21\)", get_query_plan(result)
    )
    assert [tuple(row.values()) for row in collect_rows(result)] == [
        ("a.csv", 1000, 500, 500, 1, 502, "duplicated")
    ]
