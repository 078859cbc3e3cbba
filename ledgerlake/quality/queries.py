"""Data quality queries over a snapshot folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from ledgerlake.plans.bronze import distinct_file_names
from ledgerlake.quality import bookings, exports, loads, overlaps
from ledgerlake.sources.exports import split_archived_files
from ledgerlake.sources.snapshot import Snapshot


def discover_new_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the exports that have not been loaded yet, with their load order."""
    snapshot = Snapshot(spark, folder)
    listing = snapshot.export_files.select(
        "file_name", length("content").cast("bigint").alias("size_bytes")
    )
    return exports.build_load_queue(listing, distinct_file_names(snapshot.bronze))


def export_file_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each landing file's status and record count, and record unreadable files in the quarantine table."""
    snapshot = Snapshot(spark, folder)
    return exports.quarantine_files(
        snapshot.results, split_archived_files(snapshot.export_files)
    )


def export_header_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report missing, extra and reordered columns in each export's header."""
    return exports.audit_headers(Snapshot(spark, folder).export_files)


def preview_export_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first five export records and the total record count."""
    return exports.preview_records(
        split_archived_files(Snapshot(spark, folder).export_files)
    )


def infer_export_column_types(spark: SparkSession, folder: str) -> DataFrame:
    """Report drift in each column's inferred type across exports."""
    return exports.column_type_drift(
        split_archived_files(Snapshot(spark, folder).export_files)
    )


def bronze_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile every raw text column."""
    return loads.profile_columns(Snapshot(spark, folder).bronze)


def staging_constraint_report(spark: SparkSession, folder: str) -> DataFrame:
    """Check each staging constraint against staged and pending rows."""
    snapshot = Snapshot(spark, folder)
    return loads.constraint_report(snapshot.staging, snapshot.bronze)


def reconcile_bronze_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows in each source file that were never staged or were staged more than once."""
    snapshot = Snapshot(spark, folder)
    return loads.reconcile_row_counts(snapshot.bronze, snapshot.staging)


def ingest_monitor_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Report daily file counts, row counts and ingestion lag."""
    return loads.daily_ingest_metrics(Snapshot(spark, folder).staging)


def overlapping_export_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of loaded exports that share bookings."""
    return overlaps.find_overlapping_files(Snapshot(spark, folder).bronze)


def drop_reexported_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate staging rows across overlapping exports, then store and return the result."""
    snapshot = Snapshot(spark, folder)
    deduplicated = snapshot.results.store(
        "silver.distinct_bookings", overlaps.deduplicate_reexports(snapshot.staging)
    )
    return deduplicated.select(
        "stg_transaction_id",
        "source_file",
        "account",
        "transaction_date",
        "amount",
        "occurrence_no",
        "copies_dropped",
    )


def export_coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps of at least 31 days in an account's history that no export covers."""
    return overlaps.find_coverage_gaps(Snapshot(spark, folder).staging)


def trade_amount_check(spark: SparkSession, folder: str) -> DataFrame:
    """Find trades whose amount is inconsistent with quantity, price and fee."""
    return bookings.find_amount_mismatches(Snapshot(spark, folder).staging)


def trade_price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find trades priced far from the instrument's monthly median."""
    return bookings.find_price_outliers(Snapshot(spark, folder).staging)


def dividend_holding_check(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each dividend's quantity with the prior day's holding."""
    return bookings.reconcile_dividend_holdings(Snapshot(spark, folder).staging)


def isin_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each staged ISIN's format and check digit, and report conflicting names or currencies."""
    snapshot = Snapshot(spark, folder)
    return bookings.isin_report(snapshot.staging, snapshot.instruments)
