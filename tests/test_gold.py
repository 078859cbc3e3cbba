"""Tests that gold reports reflect source changes: session views, rule updates and dashboard publishing."""

import pyarrow.parquet as pq
import pytest

from ledgerlake.gold.dashboard import CORE_VIEWS, publish_tables
from ledgerlake.gold.reports import VIEWS, read_gold_view
from ledgerlake.plans import silver
from ledgerlake.plans.run import load_new_exports, run
from ledgerlake.queries import QUERIES
from ledgerlake.schema import DIM_INSTRUMENT, FACT_TRADES, RULES, STAGING
from ledgerlake.specification import load_specification_sql
from tests.awkward import RECORD, SALE
from tests.support import (
    SNAPSHOT_TABLES,
    make_arrow_table,
    assert_same_rows,
    make_export_csv,
    make_df,
    read_rows,
    collect_rows,
    run_sql,
    write_snapshot,
)

PUBLISHED_GOLD_QUERIES = [f"gold_{view}" for view in VIEWS if f"gold_{view}" in QUERIES]


def test_session_views_reflect_new_snapshot_files(spark, awkward, tmp_path):
    tables = {
        name: read_rows(awkward, name)
        for name in ("stg_transactions", "dim_instrument")
    }

    def write_part_files(file_name: str, row_slice: slice) -> None:
        for name, rows in tables.items():
            (tmp_path / f"{name}.parquet").mkdir(exist_ok=True)
            pq.write_table(
                make_arrow_table(SNAPSHOT_TABLES[name], rows[row_slice]),
                tmp_path / f"{name}.parquet" / file_name,
            )

    write_part_files("early.parquet", slice(1))
    for name in PUBLISHED_GOLD_QUERIES:
        QUERIES[name](spark, str(tmp_path))
    write_part_files("late.parquet", slice(1, None))
    for name in PUBLISHED_GOLD_QUERIES:
        assert_same_rows(
            spark.table(name), run_sql(awkward, load_specification_sql(name))
        )


def test_session_views_reflect_new_warehouse_loads(spark, warehouse, landing, tmp_path):
    (landing / "1.csv").write_bytes(make_export_csv(SALE))
    run(warehouse, str(landing))
    for name in PUBLISHED_GOLD_QUERIES:
        QUERIES[name](spark, warehouse.root)
    (landing / "2.csv").write_bytes(make_export_csv(SALE, RECORD))
    load_new_exports(warehouse, str(landing))
    assert [
        row["closed_count"] for row in collect_rows(spark.table("gold_trade_stats"))
    ] == [2]
    tables = {
        table.short_name: collect_rows(warehouse.read(table))
        for table in (STAGING, DIM_INSTRUMENT)
    }
    snapshot_dir = write_snapshot(tmp_path, **tables)
    for name in PUBLISHED_GOLD_QUERIES:
        assert_same_rows(
            spark.table(name), run_sql(snapshot_dir, load_specification_sql(name))
        )


def test_gold_reflects_added_updated_and_deleted_rules(spark, warehouse, landing):
    def get_issuers() -> list[str]:
        return sorted(
            row["issuer"]
            for row in collect_rows(
                read_gold_view(warehouse, "result_by_direction_issuer_month")
            )
        )

    def apply_issuer_rules(*issuers: str) -> None:
        rule = {"rule_id": 1, "target_attribute": "issuer", "name_pattern": "% OBQ"}
        warehouse.store(
            RULES.name,
            make_df(
                spark,
                RULES.types,
                [rule | {"assigned_value": issuer} for issuer in issuers],
            ),
        )
        silver.reclassify_instruments(warehouse)

    (landing / "1.csv").write_bytes(make_export_csv(RECORD.replace("NRV", "OBQ")))
    run(warehouse, str(landing))
    fact_parts = warehouse.latest().parts(FACT_TRADES)
    assert get_issuers() == ["Unknown"]
    apply_issuer_rules("OBQ")
    assert (
        get_issuers() == ["OBQ"] and warehouse.latest().parts(FACT_TRADES) == fact_parts
    )
    apply_issuer_rules("Obq Bank")
    (landing / "2.csv").write_bytes(
        make_export_csv(SALE.replace("Ny Aktie", "BEAR TE OBQ"))
    )
    load_new_exports(warehouse, str(landing))
    assert get_issuers() == ["Obq Bank"] * 2
    apply_issuer_rules()
    assert get_issuers() == ["Unknown"] * 2
    assert sorted(
        row["instrument_id"] for row in collect_rows(warehouse.read(DIM_INSTRUMENT))
    ) == [1, 2]


def test_rerun_overwrites_extract_at_same_path(spark, awkward):
    expected = run_sql(awkward, load_specification_sql("gold_trade_details"))
    files = [
        file
        for _ in range(2)
        for file in QUERIES["gold_trade_details"](spark, awkward).inputFiles()
    ]
    (extract_dir,) = {file.rpartition("/")[0] for file in files}
    assert_same_rows(pq.read_table(extract_dir).to_pylist(), expected)


def test_publish_keeps_previous_edition_on_failure_and_rejects_unmanaged_directories(
    spark, tmp_path
):
    publish_tables(spark, {"one": spark.range(1), "two": spark.range(2)}, str(tmp_path))
    failing_df = spark.range(1).selectExpr("string(raise_error('lost')) AS id")
    with pytest.raises(Exception, match="lost"):
        publish_tables(spark, {"one": spark.range(9), "two": failing_df}, str(tmp_path))
    assert [len(pq.read_table(tmp_path / name)) for name in ("one", "two")] == [1, 2]
    (tmp_path / "notes").mkdir()
    with pytest.raises(FileExistsError):
        publish_tables(spark, {"notes": spark.range(1)}, str(tmp_path))


def test_published_tables_match_each_load(spark, awkward, tmp_path):
    sql_by_table = {
        f"gold_{view}": load_specification_sql(f"gold_{view}") for view in CORE_VIEWS
    } | {
        "dim_instrument": "FROM dim_instrument",
        "dim_date": load_specification_sql("build_dim_date"),
        "fact_trades": load_specification_sql("trades"),
        "fact_cash_movements": "FROM stg_transactions WHERE (transaction_type IN ('Köp', 'Sälj')) IS NOT TRUE",
    }
    control_columns = {
        "fact_trades": "amount",
        "fact_cash_movements": "amount",
        "gold_fees_by_month": "fee_total",
    }
    control_columns |= {"gold_cash_flow_by_account_month": "net_amount"}
    tables = {"dim_instrument": read_rows(awkward, "dim_instrument")}
    expected = []
    for edition_no, staging_sql in enumerate(
        ("FROM stg_transactions", load_specification_sql("enlarged_staging")), 1
    ):
        tables[STAGING.short_name] = run_sql(awkward, staging_sql)
        upserted_instruments = run_sql(
            write_snapshot(tmp_path, **tables),
            load_specification_sql("upsert_dim_instrument"),
        )
        tables["dim_instrument"] = upserted_instruments
        snapshot_dir = write_snapshot(tmp_path, **tables)
        for name, sql in sql_by_table.items():
            total_expr = (
                "NULL"
                if name.startswith("dim_")
                else f"coalesce(sum({control_columns.get(name, 'result_total')}), 0)"
            )
            (totals,) = run_sql(
                snapshot_dir,
                f"SELECT count(*) AS row_count, {total_expr} AS control_total FROM ({sql})",
            )
            expected.append({"edition_no": edition_no, "table_name": name} | totals)
    dashboard_dir = tmp_path / "dashboard"
    assert_same_rows(
        QUERIES["publish_dashboard_tables"](spark, awkward, str(dashboard_dir)),
        expected,
    )
    published_rows = pq.read_table(
        dashboard_dir / "gold_result_by_instrument"
    ).to_pylist()
    assert_same_rows(
        published_rows, run_sql(snapshot_dir, sql_by_table["gold_result_by_instrument"])
    )
