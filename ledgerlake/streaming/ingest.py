"""Streaming ingestion from the landing folder to bronze, and from bronze to the fact tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ledgerlake.plans import bronze, silver
from ledgerlake.schema import FACT_CASH, FACT_TRADES, FILE_LOG, STAGING
from ledgerlake.sources.exports import ExportScan
from ledgerlake.sources.landing import list_files
from ledgerlake.sources.pieces import read_files
from ledgerlake.streaming.runner import StreamJob
from ledgerlake.warehouse.store import Transaction

_HAS_UNOPENED_FILES_KEY = "stream.exports_to_bronze.has_unopened_files"


def exports_to_bronze(landing_folder: str) -> StreamJob:
    """Build a job that appends each new export from ``watch_landing`` to bronze. Missing columns are null.

    Malformed files are logged and retried when they change. Files that failed to open are retried in the next batch.
    """

    def append_batch(changes: Transaction, batch_df: DataFrame) -> None:
        files_df = batch_df
        if changes.mark(_HAS_UNOPENED_FILES_KEY):
            last_run_df = changes.read_parts(
                FILE_LOG, list(changes.parts(FILE_LOG))[-1:]
            )
            retry_df = last_run_df.filter(col("status") == "io_error").join(
                batch_df, "file_name", "left_anti"
            )
            files_df = batch_df.union(
                list_files(changes.spark, landing_folder).join(
                    retry_df, "file_name", "left_semi"
                )
            )
        elif batch_df.isEmpty():
            return
        scan = ExportScan(
            read_files(
                bronze.new_files(files_df, bronze.get_loaded_file_names(changes)),
                landing_folder,
            )
        )
        bronze.append_scan(changes, scan, landing_folder)
        changes.set_mark(_HAS_UNOPENED_FILES_KEY, scan.summary.unopened_files > 0)

    return StreamJob(
        "exports_to_bronze", lambda df: df, append_batch, is_idempotent=True
    )


def _route_to_fact_tables(changes: Transaction, rows: DataFrame) -> None:
    (raw_id_offset,) = rows.agg(F.min("raw_id") - 1).first()
    silver.stage_rows(changes, rows, raw_id_offset)
    for fact_table in (FACT_TRADES, FACT_CASH):
        changes.append(
            fact_table,
            silver.build_fact_rows(changes, fact_table, changes.added(STAGING)),
        )


# Stages each new bronze row and routes it to the trade facts, cash facts or rejects. Instruments are looked up in the
# current dimension; the regular silver load adds new ones, and ``link_late_instruments`` then backfills missing ids.
BRONZE_TO_SILVER_JOB = StreamJob(
    "bronze_to_silver", lambda rows: rows, _route_to_fact_tables
)
