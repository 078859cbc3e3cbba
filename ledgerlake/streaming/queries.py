"""Run the streaming jobs on a snapshot by replaying its tables in batches, restarting after each batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ledgerlake.plans.replay import restore_snapshot
from ledgerlake.schema import (
    BRONZE,
    DIM_INSTRUMENT,
    FACT_CASH,
    FACT_TRADES,
    RAW_COLUMNS,
    REJECTS,
    STAGING,
    Table,
)
from ledgerlake.sources.snapshot import Snapshot
from ledgerlake.streaming import ingest, monitors, positions, reexports, summaries
from ledgerlake.streaming.replay import replay_exports, replay_rows
from ledgerlake.streaming.runner import StreamJob
from ledgerlake.warehouse.revisions import MergeOnReadTable
from ledgerlake.warehouse.store import Warehouse


def _replay_and_read_table(
    job: StreamJob, rows: DataFrame, table: Table | MergeOnReadTable
) -> DataFrame:
    warehouse = Warehouse.scratch(rows.sparkSession)
    replay_rows(warehouse, job, rows)
    return (
        table.current(warehouse.latest())
        if isinstance(table, MergeOnReadTable)
        else warehouse.read(table)
    )


def stream_exports_to_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rows that the landing folder stream appends to bronze."""
    snapshot = Snapshot(spark, folder)
    warehouse = restore_snapshot(snapshot, BRONZE)
    base_version = warehouse.latest()
    replay_exports(warehouse, snapshot.export_files)
    return (
        warehouse.latest()
        .added_since(base_version, BRONZE)
        .select("source_file", *RAW_COLUMNS)
    )


def stream_bronze_to_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Return the destination of each previously unstaged bronze row: trade facts, cash facts or rejects."""
    snapshot = Snapshot(spark, folder)
    warehouse = restore_snapshot(snapshot, STAGING, DIM_INSTRUMENT)
    replay_rows(warehouse, ingest.BRONZE_TO_SILVER_JOB, snapshot.bronze)
    version = warehouse.latest()
    trades_df, cash_df = (
        version.read(fact_table).select(
            col("bronze_raw_id").alias("raw_id"),
            lit(fact_table.short_name).alias("destination"),
            "transaction_date",
            "account",
            "quantity",
            "amount",
            "instrument_id",
        )
        for fact_table in (FACT_TRADES, FACT_CASH)
    )
    rejected_df = (
        version.read(REJECTS)
        .select("raw_id", lit("rejects").alias("destination"))
        .distinct()
    )
    return trades_df.union(cash_df).unionByName(rejected_df, allowMissingColumns=True)


def stream_instrument_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Return each instrument's latest name and trading date range."""
    return _replay_and_read_table(
        summaries.INSTRUMENT_UPSERT_JOB,
        Snapshot(spark, folder).staging,
        summaries.INSTRUMENT_SPANS,
    )


def stream_weekly_results(spark: SparkSession, folder: str) -> DataFrame:
    """Return weekly P&L and fee totals per account, updated for late-arriving rows."""
    return _replay_and_read_table(
        summaries.WEEKLY_RESULTS_JOB,
        Snapshot(spark, folder).staging,
        summaries.WEEKLY_TOTALS,
    )


def stream_position_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the trades that opened, closed or reversed a position."""
    return _replay_and_read_table(
        positions.POSITION_CHANGES_JOB,
        Snapshot(spark, folder).staging,
        positions.POSITION_EVENTS,
    )


def stream_drop_reexports(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw rows that do not duplicate a row from an earlier export."""
    deduplicated_df = _replay_and_read_table(
        reexports.DROP_REEXPORTS_JOB,
        Snapshot(spark, folder).bronze,
        reexports.FIRST_DELIVERIES,
    )
    return deduplicated_df.select("raw_id", "source_file", "first_raw_id")


def stream_late_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Return late-arriving bookings, dated well before their account's high-water mark."""
    return _replay_and_read_table(
        monitors.LATE_BOOKINGS_JOB,
        Snapshot(spark, folder).staging,
        monitors.LATE_ALERTS,
    )


def stream_load_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the bronze load runs."""
    return _replay_and_read_table(
        monitors.LOAD_RUNS_JOB, Snapshot(spark, folder).bronze, monitors.LOAD_RUNS_TABLE
    )
