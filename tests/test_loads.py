"""Tests for the load pipelines: published output, idempotency and failure recovery."""

from collections import Counter, defaultdict
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ledgerlake.gold.reports import VIEWS, read_gold_view
from ledgerlake.plans import queries, silver
from ledgerlake.plans.archive import archive_staged_files
from ledgerlake.plans.bronze import MissingColumnsError, load_bronze
from ledgerlake.plans.calendar import extend_dim_date
from ledgerlake.plans.corrections import replace_corrected_files
from ledgerlake.plans.drills import simulate_deliveries
from ledgerlake.plans.monthly_summary import ACCOUNT_MONTHS, refresh_account_months
from ledgerlake.plans.replay import restore_snapshot, seed_from_snapshot
from ledgerlake.plans.run import create_warehouse, load_new_exports, run
from ledgerlake.schema import (
    BRONZE,
    BRONZE_ARCHIVE,
    DIM_DATE,
    DIM_INSTRUMENT,
    FACT_CASH,
    FACT_TRADES,
    FILE_LOG,
    HEADERS,
    REJECTS,
    RUN_LOG,
    SILVER_TABLES,
    STAGING,
)
from ledgerlake.silver.staging import ConstraintError, validate_new_rows
from ledgerlake.sources import database
from ledgerlake.sources.snapshot import Snapshot
from ledgerlake.specification import load_specification_sql
from ledgerlake.warehouse.catalog import Catalog
from tests.awkward import RECORD, SALE
from tests.plain_exports import new_files, read_files, flatten_records
from tests.support import (
    assert_same_rows,
    make_export_csv,
    make_df,
    read_rows,
    collect_rows,
    run_sql,
    staged,
    write_snapshot,
)

# Synthetic records. The second deliberately has an invalid date and a fractional quantity.
DEPOSIT_RECORD = "2024-01-05;ISK 1;Insättning;Lön;;;1 000,00;SEK;;;;;"
INVALID_RECORD = "2024-02-30;ISK 1;Köp;X;1,5;1;1;SEK;;;SEK;;"


def as_bronze(records: list[dict], after_id: int) -> list[dict]:
    return [
        record | {"raw_id": after_id + offset, "loaded_at": datetime(2026, 5, 1)}
        for offset, record in enumerate(records, 1)
    ]


def column(warehouse, table, name: str) -> list:
    return sorted(row[name] for row in collect_rows(warehouse.read(table)))


def test_bronze_load_appends_new_files_in_order(spark, snapshot):
    max_raw_id = max(
        row["raw_id"] for row in read_rows(snapshot, "bronze_transactions")
    )
    expected = [
        record | {"raw_id": max_raw_id + offset}
        for offset, record in enumerate(flatten_records(new_files(snapshot)), 1)
    ]
    assert_same_rows(queries.load_bronze_incremental(spark, snapshot), expected)


def test_end_to_end_run_builds_gold_from_existing_and_new_rows(
    spark, snapshot, tmp_path
):
    tables = {
        name: read_rows(snapshot, name)
        for name in ("bronze_transactions", "stg_transactions", "dim_instrument")
    }
    tables["bronze_transactions"] += as_bronze(
        flatten_records(new_files(snapshot)), 10**9
    )
    tables["stg_transactions"] = run_sql(
        write_snapshot(tmp_path, **tables), load_specification_sql("enlarged_staging")
    )
    tables["dim_instrument"] = run_sql(
        write_snapshot(tmp_path, **tables),
        load_specification_sql("upsert_dim_instrument"),
    )
    view_sql = load_specification_sql("gold_result_by_direction_issuer_month")
    expected = run_sql(
        write_snapshot(tmp_path, **tables),
        f"SELECT * EXCLUDE (win_count, loss_count) FROM ({view_sql})",
    )
    assert_same_rows(queries.run_landing_to_gold(spark, snapshot), expected)


def test_first_run_accounts_for_every_record(spark, snapshot, tmp_path):
    snapshot_dir = write_snapshot(
        tmp_path,
        bronze_transactions=as_bronze(flatten_records(read_files(snapshot)), 0),
    )
    expected_sql = f"""
        SELECT
            b.source_file,
            count(*) AS bronze_rows,
            count(*) - count(bronze_raw_id) AS rejected_rows,
            count(*) FILTER (transaction_type IN ('Köp', 'Sälj')) AS trade_rows,
            count(bronze_raw_id) - trade_rows AS cash_rows,
            coalesce(sum(amount), 0) AS amount_total,
            count(DISTINCT s.isin) AS instrument_count
        FROM bronze_transactions b LEFT JOIN ({load_specification_sql("stage_bronze_rows")}) s ON bronze_raw_id = raw_id
        GROUP BY 1
    """
    assert_same_rows(
        queries.first_run_bootstrap(spark, snapshot),
        run_sql(snapshot_dir, expected_sql),
    )


def test_runs_are_logged_and_skip_silver_without_new_rows(spark, awkward):
    pending_files, bronze_count, expected = (
        new_files(awkward),
        len(read_rows(awkward, "bronze_transactions")),
        [],
    )
    for run_no, arrival_cutoff in enumerate(
        (datetime(2026, 4, 15), datetime.max, datetime.max), 1
    ):
        files = [file for file in pending_files if file.arrived_at < arrival_cutoff]
        pending_files = [
            file for file in pending_files if not (file in files and file.lines)
        ]
        rows_loaded = len(flatten_records(files))
        bronze_count += rows_loaded
        counts = {
            "new_files": len(files),
            "unreadable_files": sum(not file.is_readable for file in files),
            "rows_loaded": rows_loaded,
        }
        outcome = {
            "bronze_rows": bronze_count,
            "silver_ran": rows_loaded > 0,
            "status": "loaded" if rows_loaded else "skipped",
        }
        expected.append({"run_no": run_no} | counts | outcome)
    assert_same_rows(queries.gated_runs_log(spark, awkward), expected)


def test_resumed_bronze_load_matches_uninterrupted_load(spark, awkward):
    new_exports = new_files(awkward)
    isins_by_file = defaultdict(list)
    for row in read_rows(awkward, "bronze_transactions") + flatten_records(new_exports):
        isins_by_file[row["source_file"]].append(row["isin"])
    expected = [
        {
            "source_file": name,
            "row_count": len(isins),
            "isin_count": len(set(isins) - {None}),
            "is_new": name in {file.name for file in new_exports},
        }
        for name, isins in isins_by_file.items()
    ]
    assert_same_rows(queries.resume_bronze_load(spark, awkward), expected)


def test_corrections_are_reported(spark, snapshot):
    bronze_counts, staging_counts = (
        Counter(row["source_file"] for row in read_rows(snapshot, name))
        for name in ("bronze_transactions", "stg_transactions")
    )
    expected = [
        {
            "source_file": file.name,
            "rows_removed": bronze_counts[file.name],
            "staged_rows_removed": staging_counts[file.name],
            "rows_added": len(file.lines),
            "isin_count": len({record["isin"] for record in file.records} - {None}),
        }
        for file in read_files(snapshot)
        if file.lines and file.name in bronze_counts
    ]
    assert_same_rows(queries.replace_corrected_files(spark, snapshot), expected)


def test_warehouse_lifecycle(spark, warehouse, landing):
    (landing / "1.csv").write_bytes(
        make_export_csv(RECORD, DEPOSIT_RECORD, INVALID_RECORD)
    )
    (landing / "2.csv").write_bytes(b"\xff")
    assert run(warehouse, str(landing)).rows_loaded == 3
    assert spark.table(warehouse.catalog.name(STAGING.name)).dtypes == list(
        STAGING.types.items()
    )
    assert column(warehouse, REJECTS, "reason") == ["bad_date", "not_whole"]
    assert column(warehouse, FILE_LOG, "status") == ["bad_encoding", "loaded"]

    previous_version = warehouse.latest()
    assert run(warehouse, str(landing)).status == "skipped"
    assert all(
        warehouse.latest().parts(table) == previous_version.parts(table)
        for table in (BRONZE, REJECTS, *SILVER_TABLES)
    )

    # The unreadable file is retried, and a late-arriving older transaction does not overwrite the instrument name.
    (landing / "2.csv").write_bytes(
        make_export_csv(
            SALE, RECORD.replace("2024", "2023").replace("BULL OLJA", "Old")
        )
    )
    assert run(warehouse, str(landing)).rows_loaded == 2
    assert column(warehouse, STAGING, "stg_transaction_id") == [1, 2, 3, 4]
    assert column(warehouse, DIM_INSTRUMENT, "instrument_name") == [
        "BULL OLJA X5 NRV",
        "Ny Aktie",
    ]
    assert len(column(warehouse, REJECTS, "reason")) == 2
    assert (
        read_gold_view(warehouse, "result_by_direction_issuer_month")
        .agg(F.sum("trade_count"))
        .first()[0]
        == 3
    )
    assert warehouse.read(DIM_DATE).count() == 365 + 366
    assert all(not read_gold_view(warehouse, view).isEmpty() for view in VIEWS)

    (landing / "1.csv").write_bytes(
        make_export_csv(DEPOSIT_RECORD.replace("1 000", "2 000"))
    )
    (landing / "2.csv").write_bytes(make_export_csv())
    replace_corrected_files(warehouse, str(landing))
    catchup_run = run(warehouse, str(landing))
    assert (catchup_run.silver_ran, catchup_run.status) == (True, "skipped")
    assert column(warehouse, FACT_CASH, "amount") == [Decimal(2000)]
    assert column(warehouse, FACT_TRADES, "side") == ["buy", "sell"]
    assert column(warehouse, DIM_INSTRUMENT, "instrument_name") == [
        "Ny Aktie",
        "Old X5 NRV",
    ]
    assert column(warehouse, REJECTS, "reason") == []
    assert column(warehouse, RUN_LOG, "run_no") == [1, 2, 3, 4]


def test_run_fails_when_column_is_missing_from_all_new_files(warehouse, landing):
    (landing / "1.csv").write_bytes(make_export_csv(RECORD[:-1], headers=HEADERS[:-1]))
    with pytest.raises(MissingColumnsError, match="Resultat"):
        run(warehouse, str(landing))
    assert not warehouse.latest().has(BRONZE)
    (run_entry,) = collect_rows(warehouse.read(RUN_LOG))
    assert (run_entry["status"], run_entry["new_files"], run_entry["silver_ran"]) == (
        "failed",
        1,
        False,
    )
    assert "Resultat" in run_entry["error"]
    (file_entry,) = collect_rows(warehouse.read(FILE_LOG))
    assert (
        file_entry["status"],
        file_entry["rows_loaded"],
        file_entry["missing_columns"],
    ) == ("held_back", 0, "Resultat")

    (landing / "2.csv").write_bytes(make_export_csv())
    assert load_bronze(warehouse, str(landing)).records == 1


def test_unreadable_bronze_raises_instead_of_reading_as_empty(
    spark, warehouse, landing, tmp_path
):
    (landing / "1.csv").write_bytes(make_export_csv(RECORD))
    seed_from_snapshot(
        warehouse,
        Snapshot(
            spark, write_snapshot(tmp_path, bronze_transactions=as_bronze([{}], 0))
        ),
        BRONZE,
    )
    (tmp_path / "bronze_transactions.parquet").unlink()
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        load_bronze(warehouse, str(landing))


def test_silver_load_is_idempotent(warehouse, landing):
    (landing / "1.csv").write_bytes(
        make_export_csv(RECORD, DEPOSIT_RECORD, INVALID_RECORD)
    )
    load_bronze(warehouse, str(landing))
    silver.load_silver(warehouse)
    first_load_rows = {
        table.name: collect_rows(warehouse.read(table))
        for table in (*SILVER_TABLES, REJECTS)
    }
    silver.load_silver(warehouse)
    for table in (*SILVER_TABLES, REJECTS):
        assert_same_rows(warehouse.read(table), first_load_rows[table.name])


def test_incremental_silver_load_matches_single_batch_load(spark, awkward):
    snapshot = Snapshot(spark, awkward)
    batch_warehouse = restore_snapshot(snapshot, BRONZE, STAGING, DIM_INSTRUMENT)
    incremental_warehouse = restore_snapshot(snapshot, STAGING, DIM_INSTRUMENT)
    silver.load_silver(batch_warehouse)
    for predicate in ("raw_id < 600", "raw_id >= 600"):
        with incremental_warehouse.transaction() as txn:
            txn.append(BRONZE, snapshot.bronze.filter(predicate))
        silver.load_silver(incremental_warehouse)
    for table in (*SILVER_TABLES, REJECTS):
        # Surrogate keys for new instruments and rows depend on arrival order, so exclude them.
        surrogate_keys = ("instrument_id", "stg_transaction_id")
        batch_df, incremental_df = (
            warehouse.read(table).drop(*surrogate_keys)
            for warehouse in (batch_warehouse, incremental_warehouse)
        )
        assert_same_rows(incremental_df, collect_rows(batch_df))
    assert column(batch_warehouse, STAGING, "stg_transaction_id") == column(
        incremental_warehouse, STAGING, "stg_transaction_id"
    )


def test_staged_rows_match_specification_sql_and_have_contiguous_ids(spark, snapshot):
    result = collect_rows(queries.stage_bronze_rows(spark, snapshot))
    expected = run_sql(snapshot, load_specification_sql("stage_bronze_rows"))
    actual_ids, expected_ids = (
        sorted(row.pop("stg_transaction_id") for row in rows)
        for rows in (result, expected)
    )
    assert actual_ids == expected_ids != []
    assert_same_rows(result, expected)


@pytest.mark.parametrize(
    "fault, constraint",
    [
        ({"stg_transaction_id": 6}, "primary_key"),
        ({"stg_transaction_id": 5}, "primary_key"),
        ({"source_file": None}, "not_null"),
        ({"isin": "x" * 13}, "isin_length"),
    ],
)
def test_constraint_violation_raises(spark, fault, constraint):
    staging_df = make_df(
        spark,
        STAGING.types,
        staged({"stg_transaction_id": 6}, {"stg_transaction_id": 7} | fault),
    )
    with pytest.raises(ConstraintError, match=constraint):
        validate_new_rows(staging_df, highest_id=5)


def test_refresh_rewrites_only_month_partitions_with_new_rows(spark, warehouse):
    rows = staged(
        {"transaction_date": "2024-01-10", "isin": "X", "amount": 1},
        {"transaction_date": "2024-02-10", "isin": "X", "amount": 2},
        {
            "transaction_date": "2024-01-20",
            "isin": "X",
            "amount": 4,
            "loaded_at": datetime(2024, 6, 1),
        },
    )
    refresh_account_months(warehouse, make_df(spark, STAGING.types, rows[:2]))
    first_version = warehouse.latest()
    refresh_account_months(warehouse, make_df(spark, STAGING.types, rows))
    second_version = warehouse.latest()
    assert [
        month
        for month, path in second_version.parts(ACCOUNT_MONTHS).items()
        if path != first_version.parts(ACCOUNT_MONTHS)[month]
    ] == ["2024-01-01"]
    assert column(warehouse, ACCOUNT_MONTHS, "amount_total") == [2, 5]
    assert column(warehouse, ACCOUNT_MONTHS, "instrument_count") == [1, 1]
    refresh_account_months(warehouse, make_df(spark, STAGING.types, rows))
    assert warehouse.latest().number == second_version.number


def test_correction_recomputes_only_affected_months_and_instruments(warehouse, landing):
    may_sale = SALE.replace("2024-04", "2024-05")
    (landing / "1.csv").write_bytes(make_export_csv(RECORD, may_sale))
    (landing / "2.csv").write_bytes(
        make_export_csv(SALE, may_sale.replace("Ny Aktie", "Fel namn"))
    )
    run(warehouse, str(landing))
    refresh_account_months(warehouse, warehouse.read(STAGING))
    previous_version = warehouse.latest()

    corrections_dir = landing / "corrected"
    corrections_dir.mkdir()
    (corrections_dir / "2.csv").write_bytes(make_export_csv(DEPOSIT_RECORD))
    replace_corrected_files(warehouse, str(corrections_dir))
    assert warehouse.latest().mark(silver.LOADED_THROUGH) == previous_version.mark(
        silver.LOADED_THROUGH
    )
    silver.load_silver(warehouse)
    refresh_account_months(warehouse, warehouse.read(STAGING))
    assert (
        warehouse.latest().parts(ACCOUNT_MONTHS)["2024-03-01"]
        == previous_version.parts(ACCOUNT_MONTHS)["2024-03-01"]
    )
    assert column(warehouse, ACCOUNT_MONTHS, "amount_total") == [-16, 24, 1000]
    assert column(warehouse, ACCOUNT_MONTHS, "instrument_count") == [0, 1, 1]
    assert column(warehouse, DIM_INSTRUMENT, "instrument_name") == [
        "BULL OLJA X5 NRV",
        "Ny Aktie",
    ]


def test_silver_tables_update_atomically_for_sql_readers(
    spark, warehouse, landing, monkeypatch
):
    (landing / "1.csv").write_bytes(make_export_csv(RECORD, DEPOSIT_RECORD))
    run(warehouse, str(landing))
    original_create_view = Catalog.create_view
    observed_counts = set()

    def create_view_and_record_counts(catalog, name, query):
        original_create_view(catalog, name, query)
        observed_counts.add(
            tuple(
                spark.table(catalog.name(table.name)).count() for table in SILVER_TABLES
            )
        )

    monkeypatch.setattr(Catalog, "create_view", create_view_and_record_counts)
    (landing / "2.csv").write_bytes(make_export_csv(SALE, DEPOSIT_RECORD))
    load_new_exports(warehouse, str(landing))
    assert observed_counts == {(2, 1, 1, 1), (4, 2, 2, 2)}


def test_incremental_loads_do_not_scan_bronze_history(
    spark, warehouse, landing, tmp_path
):
    snapshot_dir = write_snapshot(
        tmp_path, bronze_transactions=as_bronze([{"source_file": "old.csv"}], 0)
    )
    seed_from_snapshot(warehouse, Snapshot(spark, snapshot_dir), BRONZE)
    (landing / "old.csv").write_bytes(make_export_csv(RECORD))
    assert load_bronze(warehouse, str(landing)).files == 0
    (tmp_path / "bronze_transactions.parquet").unlink()
    assert load_bronze(warehouse, str(landing)).files == 0
    (landing / "new.csv").write_bytes(make_export_csv(RECORD))
    assert load_bronze(warehouse, str(landing)).records == 1


def test_facts_are_partitioned_by_year_and_calendar_view_works_without_dim_date(
    spark, warehouse, landing
):
    (landing / "1.csv").write_bytes(
        make_export_csv(
            RECORD, RECORD.replace("2024", "2022"), RECORD.removeprefix("2024-03-01")
        )
    )
    create_warehouse(warehouse)
    load_new_exports(warehouse, str(landing))
    partitions = sorted(
        path.split("/")[-2] for path in warehouse.read(FACT_TRADES).inputFiles()
    )
    assert partitions == ["year=2022", "year=2024", "year=__HIVE_DEFAULT_PARTITION__"]
    assert warehouse.read(DIM_DATE).isEmpty()
    assert (
        read_gold_view(warehouse, "trading_calendar")
        .agg(F.sum("trade_count"))
        .first()[0]
        == 2
    )

    assert extend_dim_date(warehouse) == 2
    extended_version = warehouse.latest()
    assert (extend_dim_date(warehouse), warehouse.latest().number) == (
        0,
        extended_version.number,
    )
    assert extended_version.row_count(DIM_DATE) == 365 + 365 + 366


def test_failed_export_is_logged_on_every_run_and_loaded_once_repaired(
    spark, warehouse
):
    valid_csv = make_export_csv(RECORD, DEPOSIT_RECORD)
    # Deliberately corrupted: first a missing header column, then an invalid byte on line 4.
    contents = [
        make_export_csv(RECORD.rpartition(";")[0], headers=HEADERS[:-1]),
        valid_csv + b"\xff",
        valid_csv,
        valid_csv,
    ]
    schema = {"file_name": "string", "content": "binary"}
    deliveries = (
        make_df(spark, schema, [{"file_name": "1.csv", "content": content}])
        for content in contents
    )
    log_df = simulate_deliveries(warehouse, deliveries)
    assert sorted(
        log_df.select(
            "run_no", "status", "rows_loaded", "error_line", "missing_columns"
        ).collect()
    ) == [
        (1, "held_back", 0, None, HEADERS[-1]),
        (2, "bad_encoding", 0, 4, None),
        (3, "loaded", 2, None, None),
    ]
    assert column(warehouse, BRONZE, "raw_id") == [1, 2]


def test_archived_files_are_removed_from_bronze_and_not_reloaded(spark, snapshot):
    staged_ids = {
        row["bronze_raw_id"] for row in read_rows(snapshot, "stg_transactions")
    }
    rows_by_file = defaultdict(list)
    for row in read_rows(snapshot, "bronze_transactions") + flatten_records(
        new_files(snapshot)
    ):
        rows_by_file[row["source_file"]].append(row)

    def build_expected_row(file_name: str | None, rows: list[dict]) -> dict:
        if "raw_id" not in rows[0]:
            status = "loaded"
        elif any(row["raw_id"] not in staged_ids for row in rows):
            status = "pending"
        else:
            is_archivable = file_name is not None and max(
                row["loaded_at"] for row in rows
            ) < datetime(2026, 1, 15)
            status = "archived" if is_archivable else "kept"
        archived_count = len(rows) * (status == "archived")
        isins = {row["isin"] for row in rows} - {None}
        counts = {
            "bronze_rows": len(rows) - archived_count,
            "archived_rows": archived_count,
            "isin_count": len(isins),
        }
        return {"source_file": file_name, "status": status} | counts

    assert_same_rows(
        queries.archive_bronze_files(spark, snapshot),
        [build_expected_row(*item) for item in rows_by_file.items()],
    )


def test_fully_archived_bronze_preserves_loaded_file_names_and_id_sequence(
    warehouse, landing
):
    (landing / "1.csv").write_bytes(make_export_csv(RECORD, SALE))
    load_new_exports(warehouse, str(landing))
    assert [archive_staged_files(warehouse, "2999-01-01") for _ in range(2)] == [2, 0]
    (landing / "2.csv").write_bytes(make_export_csv(DEPOSIT_RECORD))
    assert load_bronze(warehouse.reopen(), str(landing)).files == 1
    assert (
        column(warehouse, BRONZE_ARCHIVE, "raw_id"),
        column(warehouse, BRONZE, "raw_id"),
    ) == ([1, 2], [3])


def test_database_append_is_idempotent_and_preserves_rows(spark, awkward):
    bronze_df = Snapshot(spark, awkward).bronze
    target_db = database.Database.embedded(spark)
    expected = [
        row
        for row in read_rows(awkward, "bronze_transactions")
        if row["source_file"] is not None
    ]
    first_batch_count = database.append_new_files(
        bronze_df.filter(col("source_file") == "a.csv"), target_db
    )
    assert first_batch_count + database.append_new_files(bronze_df, target_db) == len(
        expected
    )
    assert database.append_new_files(bronze_df, target_db) == 0
    assert_same_rows(database.read_table(spark, target_db), expected)
