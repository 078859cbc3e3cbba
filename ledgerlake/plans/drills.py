"""Failure injection and delivery simulation for recovery testing."""

import logging
from collections.abc import Iterable
from contextlib import suppress

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ledgerlake.plans import bronze, silver
from ledgerlake.schema import BRONZE, FILE_LOG
from ledgerlake.scratch import new_folder
from ledgerlake.sources.landing import write_files_atomically
from ledgerlake.warehouse.store import Transaction, Warehouse

log = logging.getLogger(__name__)


class InjectedFailure(RuntimeError):
    """Raised deliberately to simulate a load failure."""


def simulate_bronze_load_failure(warehouse: Warehouse, landing_dir: str) -> None:
    """Fail a bronze load after writing half of its rows, possibly mid-file. The uncommitted rows remain on disk."""
    with warehouse.transaction() as txn:
        scan = bronze.scan_new_files(txn, landing_dir)
        max_raw_id = bronze.get_max_raw_id(txn)
        is_first_half = col("raw_id") <= max_raw_id + scan.summary.records // 2
        rows_written = txn.append(
            BRONZE, bronze.bronze_rows(scan, max_raw_id).filter(is_first_half)
        )
        log.error(
            "The bronze load stops after %d of %d rows",
            rows_written,
            scan.summary.records,
        )
        raise InjectedFailure("stopped in the middle of writing bronze")


def simulate_silver_load_failure(warehouse: Warehouse) -> None:
    """Fail a silver load between the trade fact and cash fact steps."""

    def fail(_: Transaction) -> None:
        raise InjectedFailure("stopped before the cash facts")

    silver.load_silver(warehouse, (*silver.STEPS[:-1], fail, silver.STEPS[-1]))


def simulate_deliveries(
    warehouse: Warehouse, deliveries: Iterable[DataFrame]
) -> DataFrame:
    """Write each batch of files to the same landing folder, run a bronze load after each, and return the file log.

    A file overwrites any earlier file with the same name. A load that fails column validation does not stop later loads.
    """
    landing_dir = new_folder(warehouse.spark, "landing")
    for files_df in deliveries:
        write_files_atomically(files_df, landing_dir)
        with suppress(bronze.MissingColumnsError):
            bronze.load_bronze(warehouse.reopen(), landing_dir)
    return warehouse.read(FILE_LOG)
