"""Replay a stored table as a stream, in its original arrival order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, percentile_approx

from ledgerlake.scratch import new_folder
from ledgerlake.sources.folders import FileSystemClient
from ledgerlake.sources.landing import write_files_atomically
from ledgerlake.streaming.ingest import exports_to_bronze
from ledgerlake.streaming.runner import StreamJob
from ledgerlake.streaming.sources import watch_landing
from ledgerlake.warehouse.store import Warehouse

DEFAULT_BATCH_COUNT = 3


def _assign_batch_number(df: DataFrame, timestamp_col: str, num_batches: int) -> Column:
    """Assign rows to consecutive batches of roughly equal size, using quantiles of ``timestamp_col``."""
    quantiles = [batch_number / num_batches for batch_number in range(1, num_batches)]
    (boundaries,) = df.agg(
        percentile_approx(timestamp_col, quantiles).cast("array<string>")
    ).first()
    is_after = [
        col(timestamp_col) > lit(boundary).cast("timestamp_ntz")
        for boundary in boundaries or []
    ]
    return sum((flag.cast("int") for flag in is_after), lit(0))


def replay_rows(
    warehouse: Warehouse,
    job: StreamJob,
    df: DataFrame,
    num_batches: int = DEFAULT_BATCH_COUNT,
) -> None:
    """Replay rows into a watched folder in batches. The job stops after each batch and resumes from its checkpoint."""
    spark = warehouse.spark
    fs = FileSystemClient(spark)
    feed_folder = new_folder(spark, "feed")
    batched_df = df.withColumn(
        "batch", _assign_batch_number(df, "loaded_at", num_batches)
    )
    batched_df.write.partitionBy("batch").parquet(f"{feed_folder}/waiting")
    fs.create(f"{feed_folder}/arrived")
    source_df = (
        spark.readStream.schema(df.schema)
        .option("recursiveFileLookup", True)
        .parquet(f"{feed_folder}/arrived")
    )
    for batch_number in range(num_batches):
        if fs.exists(f"{feed_folder}/waiting/batch={batch_number}"):
            fs.move(
                f"{feed_folder}/waiting/batch={batch_number}",
                f"{feed_folder}/arrived/{batch_number}",
            )
            job.start(warehouse.reopen(), source_df).awaitTermination()


def replay_exports(
    warehouse: Warehouse, files_df: DataFrame, num_batches: int = DEFAULT_BATCH_COUNT
) -> None:
    """Replay files into a watched landing folder in batches, restarting the bronze stream for each batch."""
    landing_folder = new_folder(warehouse.spark, "landing")
    batch_col = _assign_batch_number(files_df, "arrived_at", num_batches)
    source_df = watch_landing(warehouse.spark, landing_folder)
    for batch_number in range(num_batches):
        write_files_atomically(
            files_df.filter(batch_col == batch_number), landing_folder
        )
        exports_to_bronze(landing_folder).start(
            warehouse.reopen(), source_df
        ).awaitTermination()
