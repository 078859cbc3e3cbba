"""Skew-tolerant running aggregates within groups of any size.

A window processes each group in one task, which becomes a straggler when one account or instrument holds a third of the
table. ``OrderedGroups`` first detects these hot groups and splits them into consecutive segments that run in parallel.
Each segment is then combined with the aggregate of the preceding segments. Other groups use a plain window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)

from ledgerlake.operators.joins import null_safe_join
from ledgerlake.scratch import materialize

SEGMENT = "_segment"

# A group is split when its row count exceeds both this setting and the average shuffle partition size.
HOT_ROWS_SETTING = "spark.ledgerlake.hotGroupRows"
_DEFAULT_HOT_ROWS = 50_000
_COUNTERS_PER_PARTITION = 16
_SEGMENTS_PER_TASK = 4


@dataclass(frozen=True)
class Running:
    """A running aggregate of ``value``, with a function to combine two partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    last_row: int = Window.currentRow

    def before(self) -> "Running":
        """Return the same aggregate excluding the current row; it is null on a group's first row."""
        return replace(self, last_row=-1)


def running_sum(value: Column) -> Running:
    return Running(value, F.sum, lambda acc, x: coalesce(acc + x, acc, x))


def running_min(value: Column) -> Running:
    return Running(value, F.min, least)


def running_max(value: Column) -> Running:
    return Running(value, F.max, greatest)


def find_hot_groups(df: DataFrame, keys: Sequence[str]) -> tuple[Column, int]:
    """Return a predicate for rows in hot groups, and the number of segments to split them into (0 if there are none).

    Rows are counted per hash bucket of their keys, which takes one pass and shuffles only the counts. The number of hot
    buckets collected to the driver cannot exceed the shuffle partition count. All groups in a hot bucket count as hot.
    """
    conf = df.sparkSession.conf
    partition_count = int(conf.get("spark.sql.shuffle.partitions"))
    min_rows = int(conf.get(HOT_ROWS_SETTING, str(_DEFAULT_HOT_ROWS)))
    bucket = pmod(xxhash64(*keys), lit(partition_count * _COUNTERS_PER_PARTITION))
    counts = df.groupBy(bucket.alias("counter")).count()
    rows_per_task = counts.agg(
        greatest(F.sum("count") / partition_count, lit(min_rows))
    ).scalar()
    hot_buckets = dict(
        counts.select("counter", (col("count") / rows_per_task).alias("tasks"))
        .filter("tasks > 1")
        .collect()
    )
    return bucket.isin(list(hot_buckets)), int(
        _SEGMENTS_PER_TASK * sum(hot_buckets.values())
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted by ``order``, which must be unique within a group.

    ``segmented`` holds the rows with their segment number: 0 in regular groups, increasing from 1 across hot groups.
    """

    segmented: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    is_split: bool

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> "OrderedGroups":
        """Detect hot groups in ``df`` and split them into segments."""
        is_hot, segment_count = find_hot_groups(df, keys)
        if not segment_count:
            return cls(
                df.withColumn(SEGMENT, lit(0)), tuple(keys), tuple(order_by), False
            )

        hot_df = df.filter(is_hot).repartitionByRange(segment_count, *keys, *order_by)
        hot_df = materialize(hot_df.withColumn(SEGMENT, spark_partition_id() + 1))
        regular_df = df.filter(~is_hot).withColumn(SEGMENT, lit(0))
        return cls(regular_df.unionByName(hot_df), tuple(keys), tuple(order_by), True)

    @property
    def rows(self) -> DataFrame:
        return self.segmented.drop(SEGMENT)

    def reordered(self, order_by: Sequence[str]) -> "OrderedGroups":
        """Return the same groups with a new sort order. Detection and segmentation rerun only if there are hot groups."""
        return (
            OrderedGroups.of(self.rows, self.keys, order_by)
            if self.is_split
            else replace(self, order=tuple(order_by))
        )

    def with_columns(self, **columns: Column) -> "OrderedGroups":
        return replace(self, segmented=self.segmented.withColumns(columns))

    def accumulate(self, **columns: Running) -> "OrderedGroups":
        """Add one column for each running aggregate."""
        window = Window.partitionBy(*self.keys, SEGMENT).orderBy(*self.order)
        local_aggregates = {
            name: running.aggregate(running.value).over(
                window.rowsBetween(Window.unboundedPreceding, running.last_row)
            )
            for name, running in columns.items()
        }
        result = self.segmented.withColumns(local_aggregates)
        if not self.is_split:
            return replace(self, segmented=result)

        totals = (
            self.segmented.filter(col(SEGMENT) > 0)
            .groupBy(*self.keys, SEGMENT)
            .agg(
                *(
                    running.aggregate(running.value).alias(name)
                    for name, running in columns.items()
                )
            )
        )
        carry_cols = {
            f"_carried_{name}": running.aggregate(col(name)).over(
                self._earlier_segments()
            )
            for name, running in columns.items()
        }
        combined = {
            name: running.combine(col(f"_carried_{name}"), col(name))
            for name, running in columns.items()
        }
        return replace(
            self,
            segmented=self.carry(result, totals, carry_cols)
            .withColumns(combined)
            .drop(*carry_cols),
        )

    def _earlier_segments(self) -> WindowSpec:
        """Return a window over the preceding segments of a group. Expects one row per segment."""
        return (
            Window.partitionBy(*self.keys)
            .orderBy(SEGMENT)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    def carry(
        self, df: DataFrame, totals: DataFrame, carry_cols: dict[str, Column]
    ) -> DataFrame:
        """Compute ``carry_cols`` over per-segment ``totals`` and join them to every segment after a group's first.

        At most one group crosses each range partition boundary, so the broadcast size is bounded by the segment count.
        """
        has_predecessor = count("*").over(self._earlier_segments()) > 0
        carry_df = totals.withColumns(
            carry_cols | {"_continues": has_predecessor}
        ).filter("_continues")
        return null_safe_join(
            df,
            broadcast(carry_df.select(*self.keys, SEGMENT, *carry_cols)),
            [*self.keys, SEGMENT],
        )
