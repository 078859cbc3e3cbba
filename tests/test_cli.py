"""Tests for the CLI, run in-process with the shared Spark session."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ledgerlake.cli import main
from ledgerlake.plans.bronze import MissingColumnsError
from ledgerlake.queries import QUERIES
from ledgerlake.specification import load_specification_sql
from tests.awkward import RECORD, SALE
from tests.support import assert_same_rows, make_export_csv, run_sql

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def root(tmp_path) -> str:
    return str(tmp_path / "ware house")


@pytest.fixture
def result_of(tmp_path_factory):
    def run_with_output(*arguments: str) -> list[dict]:
        output = tmp_path_factory.mktemp("output") / "result"
        main([*arguments, "--output", str(output)])
        return pq.read_table(output).to_pylist()

    return run_with_output


def test_list_prints_every_query(capsys):
    main(["list"])
    assert [
        line.partition(": ")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(QUERIES)


def test_every_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert sorted(re.findall(r"^\| `(\w+)`", query_docs, re.MULTILINE)) == sorted(
        QUERIES
    )


def test_inspects_landing_folder_without_warehouse(landing, result_of, capsys):
    (landing / "1.csv").write_bytes(make_export_csv(RECORD, SALE))
    (landing / "2.csv").write_bytes(b"")
    assert sorted(row["status"] for row in result_of("check-files", str(landing))) == [
        "empty",
        "ok",
    ]
    main(["preview", str(landing), "1.csv"])
    assert "BULL OLJA X5 NRV" in capsys.readouterr().out


def test_end_to_end_from_exports_to_reports(landing, root, result_of, capsys):
    (landing / "1.csv").write_bytes(make_export_csv(RECORD, SALE))
    main(["run", str(landing), root])
    assert "loaded: 2 rows from 1 new files" in capsys.readouterr().out
    assert len(result_of("query", "gold_trade_details", root)) == 2
    for command in (
        ["refresh-summary"],
        ["build-calendar"],
        ["stream", "position_changes"],
    ):
        main([*command, root])
    main(["stream", "weekly_results", root])

    (landing / "1.csv").write_bytes(make_export_csv(RECORD))
    assert [
        row["rows_removed"] for row in result_of("correct", str(landing), root)
    ] == [2]
    for command in (
        ["load-silver"],
        ["refresh-summary"],
        ["link-facts"],
        ["query", "gold_trade_details"],
        ["compact"],
    ):
        main([*command, root])
    expected_counts = {
        "gold.weekly_results": 2,
        "gold.account_months": 1,
        "gold.result_by_instrument": 1,
        "gold.position_changes": 2,
        "silver.dim_date": 366,
    }
    statement = " UNION ALL ".join(
        f"SELECT '{name}' AS name, count(*) AS size FROM {name}"
        for name in expected_counts
    )
    assert {
        row["name"]: row["size"] for row in result_of("sql", root, statement)
    } == expected_counts

    for command in (
        ["extend-calendar", root],
        ["reclassify", root],
        ["archive", root, "2999-01-01"],
    ):
        main(command)
    main(["publish", root])
    assert [
        len(pq.read_table(f"{root}/dashboard/{name}"))
        for name in ("gold_trade_details", "fact_trades")
    ] == [1, 1]
    (landing / "2.csv").write_bytes(b"")
    assert [row["file_name"] for row in result_of("new-files", str(landing), root)] == [
        "2.csv"
    ]


def test_init_imports_snapshot_only_once(awkward, root, result_of):
    main(["init", root, "--snapshot", awkward, "--catalog-prefix", "second_"])
    assert (
        len(result_of("sql", root, "SELECT * FROM second_silver.dim_instrument")) == 9
    )
    expected = run_sql(awkward, load_specification_sql("rule_coverage_report"))
    assert_same_rows(result_of("query", "rule_coverage_report", root), expected)
    with pytest.raises(ValueError, match="holds rows already"):
        main(["init", root, "--snapshot", awkward])


def test_load_bronze_raises_on_missing_columns(landing, root):
    (landing / "1.csv").write_bytes(make_export_csv("2024-01-01", headers=["Datum"]))
    with pytest.raises(MissingColumnsError, match="Konto"):
        main(["load-bronze", str(landing), root])


def test_rejects_nonexistent_warehouse(root):
    with pytest.raises(FileNotFoundError, match="no warehouse"):
        main(["load-silver", root])
