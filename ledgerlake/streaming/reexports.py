"""Deduplicate incoming raw rows across exports, keeping those from the first export. Rows must arrive in load order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from ledgerlake.functions.bookings import fingerprint
from ledgerlake.operators.joins import null_safe_join
from ledgerlake.schema import BRONZE, RAW_COLUMNS, Table
from ledgerlake.streaming.runner import (
    StreamJob,
    union_rows_and_totals,
    split_rows_and_totals,
)
from ledgerlake.warehouse.store import Transaction

FIRST_DELIVERIES = Table(
    "bronze.first_deliveries", BRONZE.types | {"first_raw_id": "bigint"}
)


def _with_first_arrivals(bronze: DataFrame) -> DataFrame:
    """Track the first arrival of each content fingerprint, which permanently determines its original source file."""
    hashed_df = bronze.withColumn("content", fingerprint(*RAW_COLUMNS))
    first_arrival = F.min(struct("loaded_at", "raw_id", "source_file"))
    return union_rows_and_totals(
        hashed_df, hashed_df.groupBy("content").agg(first_arrival.alias("first"))
    )


def _append_first_deliveries(changes: Transaction, batch: DataFrame) -> None:
    """Append rows from each fingerprint's original file. Identical rows in that file are kept as separate bookings."""
    rows_df, first_arrivals_df = split_rows_and_totals(batch)
    original_files_df = first_arrivals_df.select(
        "content", "first.source_file", col("first.raw_id").alias("first_raw_id")
    )
    changes.append(
        FIRST_DELIVERIES,
        null_safe_join(rows_df, original_files_df, ["content", "source_file"], "inner"),
    )


DROP_REEXPORTS_JOB = StreamJob(
    "drop_reexports", _with_first_arrivals, _append_first_deliveries
)
