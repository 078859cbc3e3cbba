"""Archival of old bronze exports once all their rows are staged."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from ledgerlake.plans.bronze import record_loaded_file_names
from ledgerlake.schema import BRONZE, BRONZE_ARCHIVE, STAGING
from ledgerlake.scratch import materialize
from ledgerlake.silver.staging import get_unstaged_rows
from ledgerlake.warehouse.store import Version, Warehouse

log = logging.getLogger(__name__)


def pending_files(version: Version) -> DataFrame:
    """Return each distinct ``source_file`` that has unstaged rows in bronze."""
    return (
        get_unstaged_rows(version.read(BRONZE), version.read(STAGING))
        .select("source_file")
        .distinct()
    )


def archive_staged_files(warehouse: Warehouse, loaded_before: str) -> int:
    """Archive fully staged files loaded before the ``loaded_before`` date, and return the number of rows moved.

    Both tables are updated in one transaction, so an interrupted run moves nothing. Archived files remain recorded as
    loaded, and their row ids are never reused.
    """
    with warehouse.transaction() as txn:
        record_loaded_file_names(txn)
        bronze = txn.read(BRONZE)
        files = (
            bronze.dropna(subset="source_file")
            .groupBy("source_file")
            .agg(F.max("loaded_at").alias("loaded_at"))
        )
        old_files = files.filter(
            col("loaded_at") < lit(loaded_before).cast("timestamp_ntz")
        ).select("source_file")
        files_to_archive = materialize(
            old_files.join(pending_files(txn), "source_file", "left_anti")
        )
        archived_count = txn.append(
            BRONZE_ARCHIVE, bronze.join(files_to_archive, "source_file", "left_semi")
        )
        txn.delete(BRONZE, files_to_archive)
    log.info("Moved %d rows to %s", archived_count, BRONZE_ARCHIVE.name)
    return archived_count
