"""Tests for scans and joins in physical plans, which determine query cost on large tables."""

import re

import pytest

from ledgerlake.gold.reports import VIEWS
from ledgerlake.plans.replay import restore_snapshot
from ledgerlake.queries import QUERIES
from ledgerlake.schema import DIM_INSTRUMENT, STAGING
from ledgerlake.silver.facts import cash_facts, with_instrument_id
from ledgerlake.silver.staging import get_unstaged_rows
from ledgerlake.sources.exports import ExportScan, split_archived_files
from ledgerlake.sources.snapshot import Snapshot
from tests.support import get_query_plan, collect_rows, staged, write_snapshot


@pytest.mark.parametrize("view", [view for view in VIEWS if f"gold_{view}" in QUERIES])
def test_view_prunes_columns_and_pushes_filters_to_staging_scans(spark, sample, view):
    """Only the calendar scans all transaction types, and it reads only the date column."""
    plan = get_query_plan(QUERIES[f"gold_{view}"](spark, sample))
    scans = [
        node
        for node in plan.split("\n\n")
        if "Scan parquet" in node and "stg_transactions" in node
    ]
    assert scans
    for scan in scans:
        assert re.search(
            r"PushedFilters: .*transaction_type|ReadSchema: struct<transaction_date:date>",
            scan,
        )
        assert not re.search(
            r"ReadSchema: .*(source_file|instrument_name|loaded_at)", scan
        )


def test_view_without_instrument_columns_has_no_join(spark, sample):
    assert "Join" not in get_query_plan(QUERIES["gold_trade_stats"](spark, sample))


def test_id_assignment_does_not_shuffle_records(spark, sample):
    scan = ExportScan(split_archived_files(Snapshot(spark, sample).export_files))
    _, *nodes = get_query_plan(scan.numbered_records("raw_id", after=0)).split("\n\n")
    record_nodes = [node for node in nodes if "belopp" in node]
    assert record_nodes and not any("Exchange" in node for node in record_nodes)


def test_registered_silver_table_scans_only_its_own_data(spark, sample):
    warehouse = restore_snapshot(Snapshot(spark, sample), STAGING, DIM_INSTRUMENT)
    warehouse.register()
    plan = get_query_plan(
        spark.table(warehouse.catalog.name(DIM_INSTRUMENT.name)).filter("isin = 'X'")
    )
    assert "EqualTo(isin,X)" in plan and "Union" not in plan


def test_instrument_ranking_applies_top_three_limit_before_shuffle(spark, sample):
    assert re.search(
        r"row_number\(\), 3, Partial",
        get_query_plan(QUERIES["gold_best_and_worst_instruments"](spark, sample)),
    )


def test_silver_joins_facts_in_one_scan_and_does_not_aggregate_staged_ids(
    spark, tmp_path
):
    instruments = [
        {"instrument_id": 7, "isin": "X"},
        {"instrument_id": 8, "isin": None},
    ]
    transactions = staged({"isin": "X"}, {"isin": "Y"}, {"isin": None})
    snapshot = Snapshot(
        spark,
        write_snapshot(
            tmp_path, stg_transactions=transactions, dim_instrument=instruments
        ),
    )
    joined_df = with_instrument_id(cash_facts(snapshot.staging), snapshot.instruments)
    assert (
        len(re.findall("ReadSchema: .*stg_transaction_id", get_query_plan(joined_df)))
        == 1
    )
    assert {row["isin"]: row["instrument_id"] for row in collect_rows(joined_df)} == {
        "X": 7,
        "Y": None,
        None: None,
    }
    assert "Aggregate" not in get_query_plan(
        get_unstaged_rows(snapshot.bronze, snapshot.staging)
    )
