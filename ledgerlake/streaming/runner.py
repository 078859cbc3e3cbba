"""Run streaming jobs, committing each micro-batch as a warehouse transaction."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import StreamingQuery

from ledgerlake.scratch import materialize
from ledgerlake.warehouse.store import Transaction, Warehouse


@dataclass(frozen=True)
class StreamJob:
    """A streaming job: ``prepare`` builds the plan and ``apply`` writes each output micro-batch to the warehouse.

    The plan runs in update mode, so an aggregation emits only the groups changed by the batch. If ``is_idempotent`` is
    set, replayed batches are applied too, since the source may return more data on a retry.
    """

    name: str
    prepare: Callable[[DataFrame], DataFrame]
    apply: Callable[[Transaction, DataFrame], None]
    is_idempotent: bool = False

    def commit_batch(
        self, warehouse: Warehouse, batch_df: DataFrame, batch_id: int
    ) -> None:
        """Commit the batch's writes and id atomically, so that replaying it after a crash is a no-op."""
        progress_key = f"stream.{self.name}.batch_id"
        with warehouse.transaction() as changes:
            # Evaluate the batch exactly once, even on replay, because that commits the streaming state. Reading it back
            # in the warehouse's session lets Spark plan it like any table, with adaptive execution and its actual size.
            materialized_df = materialize(batch_df, warehouse.spark)
            if self.is_idempotent:
                self.apply(changes, materialized_df)
            elif batch_id > changes.mark(progress_key, -1):
                self.apply(changes, materialized_df)
                changes.set_mark(progress_key, batch_id)

    def start(
        self, warehouse: Warehouse, source_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query from its checkpoint. Without an ``interval``, process the available data and stop."""
        writer = (
            self.prepare(source_df)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{warehouse.root}/streams/{self.name}")
            .foreachBatch(
                lambda batch_df, batch_id: self.commit_batch(
                    warehouse, batch_df, batch_id
                )
            )
        )
        return (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        ).start()


def union_rows_and_totals(rows_df: DataFrame, totals_df: DataFrame) -> DataFrame:
    """Union two streams so that each batch contains its input rows and the cumulative totals for their keys.

    A stateful function would receive all rows for a key in one task. A streaming aggregation is partially aggregated
    before the shuffle, so Spark's state store tracks the totals while the rows of a hot key stay distributed.
    """
    return rows_df.select(struct("*").alias("row")).unionByName(
        totals_df.select(struct("*").alias("total")), allowMissingColumns=True
    )


def split_rows_and_totals(batch_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a batch from ``union_rows_and_totals`` back into rows and totals."""
    rows_df, totals_df = (
        batch_df.filter(col(struct_col).isNotNull()).select(f"{struct_col}.*")
        for struct_col in ("row", "total")
    )
    return rows_df, totals_df
