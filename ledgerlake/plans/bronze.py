"""Incremental bronze load: each export file is appended once, identified by file name."""

import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from ledgerlake.schema import BRONZE, FILE_LOG, LOADED_FILES, STAGING
from ledgerlake.sources.exports import ExportScan, ScanSummary
from ledgerlake.sources.faults import with_error_details
from ledgerlake.sources.landing import is_export, list_files
from ledgerlake.sources.pieces import read_files
from ledgerlake.warehouse.store import Transaction, Version, Warehouse

log = logging.getLogger(__name__)

# High-water mark of the raw ids appended by a load. A silver load is pending until it has checked all rows up to it.
APPENDED_THROUGH = "bronze.appended_through_raw_id"
_NAMES_RECORDED_THROUGH = "bronze.named_through_raw_id"
_RUN_COUNT = "bronze.runs"


class MissingColumnsError(ValueError):
    """Raised when an expected column is missing from every new file."""

    def __init__(self, summary: ScanSummary):
        super().__init__(
            f"No new file has these columns: {', '.join(summary.missing_headers)}"
        )
        self.summary = summary


def local_timestamp_literal(timestamp: datetime) -> Column:
    """Return ``timestamp`` as a ``timestamp_ntz`` literal, so that retried tasks write the same value."""
    return lit(timestamp.isoformat(timespec="milliseconds")).cast("timestamp_ntz")


def distinct_file_names(bronze: DataFrame) -> DataFrame:
    return bronze.select(col("source_file").alias("file_name")).dropna().distinct()


def _unrecorded_file_names(version: Version) -> DataFrame:
    return distinct_file_names(
        version.read_above(BRONZE, "raw_id", version.mark(_NAMES_RECORDED_THROUGH))
    )


def get_loaded_file_names(version: Version) -> DataFrame:
    """Return the names of all files ever loaded into bronze.

    Only bronze rows above the high-water mark, such as adopted rows that no load has processed, are scanned.
    """
    return version.read(LOADED_FILES).union(_unrecorded_file_names(version))


def record_loaded_file_names(txn: Transaction) -> None:
    max_raw_id = txn.highest(BRONZE, "raw_id")
    if txn.parts(BRONZE) and max_raw_id != txn.mark(_NAMES_RECORDED_THROUGH):
        txn.append(LOADED_FILES, _unrecorded_file_names(txn))
        txn.set_mark(_NAMES_RECORDED_THROUGH, max_raw_id)


def new_files(files: DataFrame, loaded_files: DataFrame) -> DataFrame:
    """Return the exports in ``files`` that are not in ``loaded_files``. Files are matched by name, not content."""
    return files.filter(is_export(col("file_name"))).join(
        loaded_files, "file_name", "left_anti"
    )


def get_max_raw_id(version: Version) -> int:
    """Return the highest raw id in bronze or staging, since staging still references archived bronze rows."""
    return max(
        version.highest(BRONZE, "raw_id"), version.highest(STAGING, "bronze_raw_id")
    )


def bronze_rows(scan: ExportScan, after_id: int) -> DataFrame:
    """Return the scanned records with a load timestamp and ids ordered by file name, then record position."""
    return scan.numbered_records("raw_id", after_id).withColumn(
        "loaded_at", local_timestamp_literal(datetime.now())
    )


def _log_files(
    txn: Transaction,
    scan: ExportScan,
    landing_dir: str,
    missing_columns: str | None = None,
) -> None:
    """Append each file's status and error to the file log. With ``missing_columns``, valid files are 'held_back'."""
    txn.set_mark(_RUN_COUNT, txn.mark(_RUN_COUNT, 0) + 1)
    if scan.summary.files:
        outcomes = scan.outcomes.replace(
            "ok", "held_back" if missing_columns else "loaded", "status"
        )
        audit_cols = {
            "run_no": lit(txn.mark(_RUN_COUNT)),
            "rows_loaded": when(
                col("status") == "loaded", col("record_count")
            ).otherwise(0),
            "missing_columns": lit(missing_columns),
            "read_at": local_timestamp_literal(datetime.now()),
        }
        txn.append(
            FILE_LOG, with_error_details(outcomes, landing_dir).withColumns(audit_cols)
        )


def append_scan(txn: Transaction, scan: ExportScan, landing_dir: str) -> None:
    """Append the scanned records to bronze, record their files as loaded, and log each file's status."""
    _log_files(txn, scan, landing_dir)
    if scan.summary.records:
        txn.append(BRONZE, bronze_rows(scan, get_max_raw_id(txn)))
        txn.set_mark(APPENDED_THROUGH, txn.highest(BRONZE, "raw_id"))
    record_loaded_file_names(txn)


def scan_new_files(version: Version, landing_dir: str) -> ExportScan:
    return ExportScan(
        read_files(
            new_files(
                list_files(version.spark, landing_dir), get_loaded_file_names(version)
            ),
            landing_dir,
        )
    )


def load_bronze(warehouse: Warehouse, landing_dir: str) -> ScanSummary:
    """Load all new files in one transaction and return a summary whose ``records`` is the number of rows loaded.

    Unreadable files are skipped and retried on the next run. If an expected column is missing from every readable file,
    nothing is loaded, and ``MissingColumnsError`` is raised after the file log is committed.
    """
    with warehouse.transaction() as txn:
        scan = scan_new_files(txn, landing_dir)
        if missing_headers := scan.summary.missing_headers:
            _log_files(txn, scan, landing_dir, ", ".join(missing_headers))
        else:
            append_scan(txn, scan, landing_dir)
    if missing_headers:
        raise MissingColumnsError(scan.summary)
    log.info("Loaded %d rows into %s", scan.summary.records, BRONZE.name)
    return scan.summary
