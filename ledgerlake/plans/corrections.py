"""Reprocessing of corrected exports redelivered under an already loaded file name, which the regular load skips."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct

from ledgerlake.plans.bronze import append_scan, get_max_raw_id, distinct_file_names
from ledgerlake.plans.monthly_summary import mark_months_stale
from ledgerlake.plans.silver import recompute_latest_observations
from ledgerlake.schema import BRONZE, FACT_CASH, FACT_TRADES, REJECTS, STAGING
from ledgerlake.scratch import materialize
from ledgerlake.sources.exports import ExportScan
from ledgerlake.sources.landing import is_export, list_files
from ledgerlake.sources.pieces import read_files
from ledgerlake.warehouse.store import Transaction, Version, Warehouse


def _count_rows_per_file(df: DataFrame, output_col: str) -> DataFrame:
    return df.groupBy("source_file").agg(count("*").alias(output_col))


def _build_correction_report(old_version: Version, new_version: Version) -> DataFrame:
    added_counts = (
        new_version.read_above(BRONZE, "raw_id", get_max_raw_id(old_version))
        .groupBy("source_file")
        .agg(count("*").alias("rows_added"), count_distinct("isin").alias("isin_count"))
    )
    return (
        added_counts.join(
            _count_rows_per_file(old_version.read(BRONZE), "rows_removed"),
            "source_file",
        )
        .join(
            _count_rows_per_file(old_version.read(STAGING), "staged_rows_removed"),
            "source_file",
            "left",
        )
        .select(
            "source_file",
            "rows_removed",
            "staged_rows_removed",
            "rows_added",
            "isin_count",
        )
        .fillna(0)
    )


def _remove_files(txn: Transaction, files: DataFrame) -> None:
    file_names = files.select(col("file_name").alias("source_file"))
    stale_df = txn.read(STAGING).join(file_names, "source_file", "left_semi")
    stale_df = materialize(
        stale_df.select("stg_transaction_id", "isin", "transaction_date")
    )
    for fact_table in (FACT_TRADES, FACT_CASH):
        txn.delete(fact_table, stale_df.select("stg_transaction_id"))
    for table in (BRONZE, STAGING, REJECTS):
        txn.delete(table, file_names)
    recompute_latest_observations(txn, stale_df.select("isin").dropna().distinct())
    mark_months_stale(txn, stale_df)


def replace_corrected_files(warehouse: Warehouse, landing_dir: str) -> DataFrame:
    """Replace the bronze rows of each corrected file with its new records, and report the rows removed and added.

    Silver data derived from the old rows is deleted in the same transaction, and the next silver load stages the new
    rows. Only Parquet files containing old rows are rewritten, and only the affected instruments and months are
    recomputed. An unreadable or empty delivery deletes nothing, and archived files cannot be corrected.
    """
    old_version = warehouse.latest()
    with warehouse.transaction() as txn:
        exports = list_files(warehouse.spark, landing_dir).filter(
            is_export(col("file_name"))
        )
        redelivered = exports.join(
            distinct_file_names(txn.read(BRONZE)), "file_name", "left_semi"
        )
        scan = ExportScan(read_files(redelivered, landing_dir))
        if scan.summary.records:
            _remove_files(txn, scan.report.filter(col("status") == "ok"))
        append_scan(txn, scan, landing_dir)
    return _build_correction_report(old_version, warehouse.latest())
