"""Streaming sources for landing folders and warehouse tables, based on Spark's built-in sources."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerlake.schema import Table
from ledgerlake.sources.folders import FileSystemClient
from ledgerlake.sources.landing import list_files_per_row
from ledgerlake.warehouse.store import Warehouse


def _create_tick_stream(spark: SparkSession) -> DataFrame:
    """Create a stream that emits one row per micro-batch."""
    return spark.readStream.format("rate-micro-batch").load(
        rowsPerBatch=1, numPartitions=1
    )


def watch_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the folder's files, emitting each when first seen and whenever its size or modification time changes.

    Spark's file source skips empty files and names starting with '_' or '.', misreads names containing '[', and never
    reprocesses a file. Instead, a task lists the folder on every tick and the state store deduplicates the listing.
    """
    return list_files_per_row(_create_tick_stream(spark), folder).dropDuplicates()


class TableFeed:
    """Copies each committed row of ``table`` exactly once into a folder watched by Spark's file source.

    The table's own folders cannot be streamed because they also contain failed loads and rewritten rows. Deletes from
    later corrections are not propagated. Each ``consumer_name`` has its own feed.
    """

    def __init__(self, warehouse: Warehouse, table: Table, consumer_name: str):
        self._warehouse, self._table = warehouse, table
        self._folder = f"{warehouse.root}/feeds/{consumer_name}"
        self._folders = FileSystemClient(warehouse.spark)
        self._folders.create(f"{self._folder}/rows")

    def stream(self) -> DataFrame:
        reader = self._warehouse.spark.readStream.schema(self._table.ddl)
        return reader.parquet(f"{self._folder}/rows", recursiveFileLookup=True)

    def forward(self) -> None:
        """Copy newly committed rows to the feed, using an atomic rename to a folder named after their maximum id."""
        version = self._warehouse.latest()
        id_column = self._table.ids[0]
        last_forwarded_id = max(
            map(int, self._folders.names(f"{self._folder}/rows")), default=None
        )
        max_id = version.highest(self._table, id_column)
        if version.parts(self._table) and max_id != last_forwarded_id:
            temp_path = f"{self._folder}/drafts/{uuid.uuid4().hex}"
            version.read_above(self._table, id_column, last_forwarded_id).write.parquet(
                temp_path
            )
            self._folders.move(temp_path, f"{self._folder}/rows/{max_id}")

    def forward_every(self, interval: str) -> StreamingQuery:
        writer = _create_tick_stream(self._warehouse.spark).writeStream.foreachBatch(
            lambda *_: self.forward()
        )
        return writer.trigger(processingTime=interval).start(
            checkpointLocation=f"{self._folder}/ticks"
        )
