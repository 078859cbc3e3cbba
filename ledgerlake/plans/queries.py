"""Run the load plans against a snapshot folder in a scratch warehouse. Results are read from the stored tables."""

from contextlib import suppress
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    length,
    lit,
    trunc,
    when,
)

from ledgerlake.functions.bookings import MONEY_TYPE, is_trade, sum_money
from ledgerlake.gold.dashboard import publish_dashboard
from ledgerlake.gold.reports import read_gold_view, register_gold_views
from ledgerlake.operators.joins import null_safe_join
from ledgerlake.plans import (
    archive,
    bronze,
    calendar,
    corrections,
    drills,
    monthly_summary,
    run,
    silver,
)
from ledgerlake.plans.replay import (
    create_landing_folder,
    restore_snapshot,
    seed_from_snapshot,
)
from ledgerlake.schema import (
    BRONZE,
    BRONZE_ARCHIVE,
    DIM_DATE,
    DIM_INSTRUMENT,
    FACT_CASH,
    FACT_TRADES,
    RAW_COLUMNS,
    REJECTS,
    RULES,
    RUN_LOG,
    SILVER_TABLES,
    STAGING,
    Table,
)
from ledgerlake.scratch import materialize
from ledgerlake.sources import database
from ledgerlake.sources.exports import scan_folder
from ledgerlake.sources.landing import write_files_atomically
from ledgerlake.sources.snapshot import Snapshot
from ledgerlake.warehouse.store import Version, Warehouse, infer_table


def _midnight(day: str) -> Column:
    return lit(day).cast("timestamp_ntz")


def _union_facts(version: Version, *columns: Column | str) -> DataFrame:
    trades_df, cash_df = (
        version.read(fact_table).select(
            lit(fact_table.short_name).alias("fact_table"), *columns
        )
        for fact_table in (FACT_TRADES, FACT_CASH)
    )
    return trades_df.union(cash_df)


def run_landing_to_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full pipeline on the snapshot and return the gold result by month, direction and issuer."""
    snapshot = Snapshot(spark, folder)
    warehouse = restore_snapshot(snapshot, BRONZE, STAGING, DIM_INSTRUMENT)
    run.run(warehouse, create_landing_folder(snapshot.export_files))
    return read_gold_view(warehouse, "result_by_direction_issuer_month").drop(
        "win_count", "loss_count"
    )


def first_run_bootstrap(spark: SparkSession, folder: str) -> DataFrame:
    """Run the initial load into an empty warehouse and return bronze, reject and fact totals per source file."""
    warehouse = Warehouse.scratch(spark)
    run.run(warehouse, create_landing_folder(Snapshot(spark, folder).export_files))
    version = warehouse.latest()
    facts_df = _union_facts(
        version, col("bronze_raw_id").alias("raw_id"), "amount", "instrument_id"
    )
    rejected_df = (
        version.read(REJECTS)
        .select("raw_id", lit(True).alias("is_rejected"))
        .distinct()
    )
    joined_df = (
        version.read(BRONZE)
        .select("raw_id", "source_file")
        .join(facts_df, "raw_id", "left")
        .join(rejected_df, "raw_id", "left")
    )
    return joined_df.groupBy("source_file").agg(
        count("*").alias("bronze_rows"),
        count("is_rejected").alias("rejected_rows"),
        count_if(col("fact_table") == FACT_TRADES.short_name).alias("trade_rows"),
        count_if(col("fact_table") == FACT_CASH.short_name).alias("cash_rows"),
        sum_money("amount").alias("amount_total"),
        count_distinct("instrument_id").alias("instrument_count"),
    )


def gated_runs_log(
    spark: SparkSession, folder: str, first_run_on: str = "2026-04-15"
) -> DataFrame:
    """Return the log of three runs: on files that arrived before ``first_run_on``, on all files, and on no new files."""
    snapshot = Snapshot(spark, folder)
    warehouse = restore_snapshot(snapshot, BRONZE, STAGING, DIM_INSTRUMENT)
    is_first_batch = col("arrived_at") < _midnight(first_run_on)
    landing_dir = create_landing_folder(snapshot.export_files.filter(is_first_batch))

    def run_scheduled_load() -> None:
        with suppress(bronze.MissingColumnsError):
            run.load_new_exports(warehouse.reopen(), landing_dir)

    run_scheduled_load()
    write_files_atomically(snapshot.export_files.filter(~is_first_batch), landing_dir)
    run_scheduled_load()
    run_scheduled_load()
    return warehouse.read(RUN_LOG).drop("started_at", "finished_at", "error")


def scan_export_files(spark: SparkSession, folder: str) -> DataFrame:
    """Scan a landing folder, store a per-file status report, and return all records from the readable exports."""
    scan = scan_folder(
        spark, create_landing_folder(Snapshot(spark, folder).export_files)
    )
    Warehouse.scratch(spark).store("ops.file_report", scan.report)
    return scan.records


def load_bronze_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Run an incremental bronze load and return the appended rows, numbered within each source file."""
    snapshot = Snapshot(spark, folder)
    warehouse = restore_snapshot(snapshot, BRONZE)
    previous_version = warehouse.latest()
    bronze.load_bronze(warehouse, create_landing_folder(snapshot.export_files))
    appended_df = warehouse.latest().added_since(previous_version, BRONZE)
    # IDs are contiguous within each file.
    first_ids_df = appended_df.groupBy("source_file").agg(
        F.min("raw_id").alias("first_id")
    )
    record_no = col("raw_id") - col("first_id") + 1
    return null_safe_join(appended_df, first_ids_df, ["source_file"]).select(
        "source_file", record_no.alias("record_no"), "raw_id", *RAW_COLUMNS
    )


def resume_bronze_load(spark: SparkSession, folder: str) -> DataFrame:
    """Fail a bronze load mid-write, restart it, and return the bronze row and ISIN counts per file."""
    snapshot = Snapshot(spark, folder)
    warehouse = restore_snapshot(snapshot, BRONZE)
    landing_dir = create_landing_folder(snapshot.export_files)
    with suppress(drills.InjectedFailure):
        drills.simulate_bronze_load_failure(warehouse, landing_dir)
    bronze.load_bronze(warehouse.reopen(), landing_dir)

    file_stats_df = (
        warehouse.read(BRONZE)
        .groupBy("source_file")
        .agg(count("*").alias("row_count"), count_distinct("isin").alias("isin_count"))
    )
    existing_files_df = snapshot.bronze.select(
        "source_file", lit(False).alias("is_new")
    ).distinct()
    return null_safe_join(file_stats_df, existing_files_df, ["source_file"]).fillna(
        {"is_new": True}
    )


def archive_bronze_files(
    spark: SparkSession, folder: str, loaded_before: str = "2026-01-15"
) -> DataFrame:
    """Archive old, fully staged exports, load the landing folder, and return row counts and status per file."""
    snapshot = Snapshot(spark, folder)
    warehouse = restore_snapshot(snapshot, BRONZE, STAGING)
    archive.archive_staged_files(warehouse, loaded_before)
    previous_max_id = bronze.get_max_raw_id(warehouse.latest())
    bronze.load_bronze(warehouse.reopen(), create_landing_folder(snapshot.export_files))

    version = warehouse.latest()
    bronze_df, archived_df = (
        version.read(table).withColumn("is_archived", lit(table == BRONZE_ARCHIVE))
        for table in (BRONZE, BRONZE_ARCHIVE)
    )
    file_stats_df = (
        bronze_df.union(archived_df)
        .groupBy("source_file")
        .agg(
            count_if(~col("is_archived")).alias("bronze_rows"),
            count_if("is_archived").alias("archived_rows"),
            count_distinct("isin").alias("isin_count"),
            F.min("raw_id").alias("first_id"),
        )
    )
    status = (
        when(col("archived_rows") > 0, "archived")
        .when(col("first_id") > previous_max_id, "loaded")
        .when(col("is_pending"), "pending")
        .otherwise("kept")
    )
    pending_df = archive.pending_files(version).withColumn("is_pending", lit(True))
    return (
        null_safe_join(file_stats_df, pending_df, ["source_file"])
        .withColumn("status", status)
        .drop("first_id", "is_pending")
    )


def replace_corrected_files(spark: SparkSession, folder: str) -> DataFrame:
    """Apply exports redelivered under an already loaded file name and report the rows removed and added for each."""
    snapshot = Snapshot(spark, folder)
    warehouse = restore_snapshot(snapshot, BRONZE, STAGING)
    return corrections.replace_corrected_files(
        warehouse, create_landing_folder(snapshot.export_files)
    )


def load_bronze_to_database(
    spark: SparkSession, folder: str, first_run_on: str = "2026-03-01"
) -> DataFrame:
    """Write bronze to a database in two runs, the first limited to files loaded before ``first_run_on``.

    Return per-file statistics from the database. An embedded database is used if ``spark.ledgerlake.jdbc.url`` is unset.
    """
    bronze_df = Snapshot(spark, folder).bronze
    target_db = database.Database.from_settings(spark) or database.Database.embedded(
        spark
    )
    initial_files_df = (
        bronze_df.filter(col("loaded_at") < _midnight(first_run_on))
        .select("source_file")
        .distinct()
    )
    database.append_new_files(
        null_safe_join(bronze_df, initial_files_df, ["source_file"], "left_semi"),
        target_db,
    )
    database.append_new_files(bronze_df, target_db)
    return (
        database.read_table(spark, target_db)
        .groupBy("source_file")
        .agg(
            count("*").alias("row_count"),
            F.min("raw_id").alias("first_raw_id"),
            F.max("raw_id").alias("last_raw_id"),
            count_if(col("belopp").isNull()).alias("null_amounts"),
            coalesce(F.sum(length("vardepapper_beskrivning")), lit(0)).alias(
                "name_characters"
            ),
        )
    )


def stage_bronze_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Clean, cast and number the pending bronze rows, and return the rows appended to staging."""
    warehouse = restore_snapshot(Snapshot(spark, folder), BRONZE, STAGING)
    previous_version = warehouse.latest()
    with warehouse.transaction() as txn:
        silver.load_staging(txn)
    return warehouse.latest().added_since(previous_version, STAGING)


def quarantine_bronze_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Store and return every field of the pending bronze rows that fails validation, without staging any rows."""
    warehouse = restore_snapshot(Snapshot(spark, folder), BRONZE, STAGING)
    with warehouse.transaction() as txn:
        silver.quarantine_rows(txn)
    return warehouse.read(REJECTS).drop("source_file")


def upsert_dim_instrument(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the staged instruments into the dimension and return it with each row's merge action."""
    warehouse = restore_snapshot(Snapshot(spark, folder), STAGING, DIM_INSTRUMENT)
    with warehouse.transaction() as txn:
        merged_df = silver.build_merged_dimension(txn)
        merge_log = infer_table("ops.instrument_merge", merged_df)
        txn.replace(merge_log, merged_df)
        txn.replace(DIM_INSTRUMENT, txn.read(merge_log))
    return warehouse.read(merge_log).select(
        "instrument_id", "previous_id", *DIM_INSTRUMENT.columns[1:], "merge_action"
    )


def _load_fact_in_two_runs(
    snapshot: Snapshot, fact_table: Table, first_run_on: str
) -> DataFrame:
    warehouse = restore_snapshot(snapshot, DIM_INSTRUMENT)
    for staging_df in (
        snapshot.staging.filter(col("loaded_at") < _midnight(first_run_on)),
        snapshot.staging,
    ):
        with warehouse.transaction() as txn:
            silver.append_facts(txn, fact_table, staging_df)
    return warehouse.read(fact_table).drop("bronze_raw_id", "isin")


def load_fact_trades(
    spark: SparkSession, folder: str, first_run_on: str = "2025-01-01"
) -> DataFrame:
    """Return the trade facts after two runs, the first limited to rows loaded before ``first_run_on``."""
    return _load_fact_in_two_runs(Snapshot(spark, folder), FACT_TRADES, first_run_on)


def load_fact_cash_movements(
    spark: SparkSession, folder: str, first_run_on: str = "2025-01-01"
) -> DataFrame:
    """Return the cash facts after two runs, the first limited to rows loaded before ``first_run_on``."""
    return _load_fact_in_two_runs(
        Snapshot(spark, folder), FACT_CASH, first_run_on
    ).select(
        "stg_transaction_id",
        "date_key",
        "transaction_date",
        "account",
        "transaction_type",
        "description",
        "instrument_id",
        "amount",
        "transaction_currency",
    )


def link_late_instruments(spark: SparkSession, folder: str) -> DataFrame:
    """Load facts before the dimension, as in streaming, then backfill their IDs and count linked rows per instrument."""
    warehouse = restore_snapshot(Snapshot(spark, folder), STAGING, DIM_INSTRUMENT)
    previous_max_id = warehouse.latest().highest(DIM_INSTRUMENT, "instrument_id")
    facts_first_steps = (
        silver.load_fact_trades,
        silver.load_fact_cash_movements,
        silver.load_dim_instrument,
    )
    silver.load_silver(warehouse, facts_first_steps)
    silver.link_late_instruments(warehouse)
    facts_df = _union_facts(warehouse.latest(), "isin", "instrument_id").filter(
        col("instrument_id") > previous_max_id
    )
    return facts_df.groupBy(*facts_df.columns).agg(count("*").alias("rows_linked"))


def build_dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Build and return the date dimension for all years that have bookings."""
    warehouse = restore_snapshot(Snapshot(spark, folder), STAGING)
    calendar.load_dim_date(warehouse)
    return warehouse.read(DIM_DATE)


def extend_dim_date(
    spark: SparkSession, folder: str, first_build_on: str = "2024-01-01"
) -> DataFrame:
    """Build the date dimension as of ``first_build_on``, extend it, and count added days and bookings per month."""
    snapshot = Snapshot(spark, folder)
    warehouse = restore_snapshot(snapshot, STAGING)
    calendar.load_dim_date(
        warehouse, snapshot.staging.filter(col("loaded_at") < _midnight(first_build_on))
    )
    previous_version = warehouse.latest()
    calendar.extend_dim_date(warehouse)

    version = warehouse.latest()
    added_df = version.added_since(previous_version, DIM_DATE).select(
        "calendar_date", lit(True).alias("is_added")
    )
    daily_counts = version.read(STAGING).groupBy(
        col("transaction_date").alias("calendar_date")
    )
    daily_counts = daily_counts.agg(
        count("*").alias("bookings"), count_if(is_trade()).alias("trades")
    )
    days_df = (
        version.read(DIM_DATE)
        .join(added_df, "calendar_date", "left")
        .join(daily_counts, "calendar_date", "left")
        .fillna(0)
    )
    return days_df.groupBy(trunc("calendar_date", "month").alias("month_start")).agg(
        count("*").cast("int").alias("day_count"),
        count("is_added").cast("int").alias("added_days"),
        F.sum("trades").alias("trade_count"),
        F.sum(col("bookings") - col("trades")).alias("cash_count"),
        F.sum(when(col("is_added"), col("bookings")).otherwise(0)).alias(
            "uncovered_count"
        ),
    )


def reclassify_dim_by_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Load the facts, reclassify the dimension using the rule table, and return the gold result by classification."""
    warehouse = restore_snapshot(
        Snapshot(spark, folder), STAGING, DIM_INSTRUMENT, RULES
    )
    silver.load_silver(warehouse, silver.STEPS[1:])
    silver.reclassify_instruments(warehouse)
    register_gold_views(warehouse)
    return read_gold_view(warehouse, "result_by_classification")


def _control_totals(
    spark: SparkSession, folder: str, name: str, edition_no: int
) -> DataFrame:
    df = spark.read.parquet(f"{folder}/{name}")
    amount_cols = [
        column
        for column in ("amount", "net_amount", "result_total", "fee_total")
        if column in df.columns
    ]
    return df.agg(
        lit(edition_no).alias("edition_no"),
        lit(name).alias("table_name"),
        count("*").alias("row_count"),
        (
            sum_money(amount_cols[0]) if amount_cols else lit(None).cast(MONEY_TYPE)
        ).alias("control_total"),
    )


def publish_dashboard_tables(
    spark: SparkSession, folder: str, dashboard_folder: str | None = None
) -> DataFrame:
    """Publish the dashboard tables before and after staging bronze, and return control totals per edition and table."""
    snapshot = Snapshot(spark, folder)
    warehouse = restore_snapshot(snapshot, STAGING, DIM_INSTRUMENT)
    dashboard_folder = dashboard_folder or f"{snapshot.dashboard_folder}/rehearsal"

    def publish_edition(edition_no: int) -> DataFrame:
        silver.load_silver(warehouse)
        table_names = publish_dashboard(warehouse, dashboard_folder)
        totals = [
            _control_totals(spark, dashboard_folder, name, edition_no)
            for name in table_names
        ]
        return materialize(reduce(DataFrame.union, totals))

    first_totals_df = publish_edition(1)
    seed_from_snapshot(warehouse, snapshot, BRONZE)
    return first_totals_df.union(publish_edition(2))


def load_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Run all silver steps and return the row count and total amount per fact table and linked instrument."""
    warehouse = restore_snapshot(
        Snapshot(spark, folder), BRONZE, STAGING, DIM_INSTRUMENT
    )
    silver.load_silver(warehouse)
    version = warehouse.latest()
    totals_df = (
        _union_facts(version, "instrument_id", "amount")
        .groupBy("fact_table", "instrument_id")
        .agg(count("*").alias("row_count"), sum_money("amount").alias("amount_total"))
    )
    return totals_df.join(version.read(DIM_INSTRUMENT), "instrument_id", "left").select(
        "fact_table",
        "isin",
        "instrument_name",
        "direction",
        "issuer",
        "row_count",
        "amount_total",
    )


def _table_totals(phase: str, version: Version) -> list[DataFrame]:
    return [
        version.read(table).agg(
            lit(phase).alias("phase"),
            lit(table.short_name).alias("table_name"),
            count("*").alias("row_count"),
            (
                sum_money("amount")
                if "amount" in table.columns
                else lit(None).cast(MONEY_TYPE)
            ).alias("amount_total"),
        )
        for table in SILVER_TABLES
    ]


def resume_after_silver_failure(spark: SparkSession, folder: str) -> DataFrame:
    """Fail the silver load between its two fact tables, then complete it by restarting with no new files.

    Return each silver table's committed row count and total amount before the load, after failure and after restart.
    """
    warehouse = restore_snapshot(
        Snapshot(spark, folder), BRONZE, STAGING, DIM_INSTRUMENT
    )
    phase_totals = _table_totals("before", warehouse.latest())
    with suppress(drills.InjectedFailure):
        drills.simulate_silver_load_failure(warehouse)
    phase_totals += _table_totals("failed", warehouse.latest())
    silver.load_silver_if_due(warehouse.reopen())
    return reduce(
        DataFrame.union, phase_totals + _table_totals("restarted", warehouse.latest())
    )


def refresh_gold_incrementally(
    spark: SparkSession, folder: str, first_build_on: str = "2025-10-01"
) -> DataFrame:
    """Build the monthly account summary from rows loaded before ``first_build_on``, then refresh it with the rest."""
    staging_df = Snapshot(spark, folder).staging
    warehouse = Warehouse.scratch(spark)
    initial_df = staging_df.filter(col("loaded_at") < _midnight(first_build_on))
    monthly_summary.refresh_account_months(warehouse, initial_df, arrival="loaded_at")
    initial_refresh_no = monthly_summary.get_refresh_count(warehouse)
    monthly_summary.refresh_account_months(warehouse, staging_df, arrival="loaded_at")
    refresh_state = (
        when(col("last_refresh") <= initial_refresh_no, "kept")
        .when(col("first_refresh") > initial_refresh_no, "added")
        .otherwise("updated")
    )
    return (
        warehouse.read(monthly_summary.ACCOUNT_MONTHS)
        .withColumn("refresh_state", refresh_state)
        .drop("first_refresh", "last_refresh")
    )
