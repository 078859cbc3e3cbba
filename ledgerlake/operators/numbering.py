"""Global row numbers and running totals without a single-partition window.

The table is range-partitioned by the sort columns and materialized, so retried tasks see the same partition boundaries.
Each partition is then processed independently and offset by the total of the preceding partitions.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    split,
    when,
)

from ledgerlake.scratch import materialize

# monotonically_increasing_id stores the row's position within its partition in the lower 33 bits.
_POSITION_MASK = (1 << 33) - 1


def _partition_offset(partitioned: DataFrame, value: Column, start: int) -> Column:
    """Return ``start`` plus the total of the preceding partitions. Collects one total per partition to the driver."""
    totals = dict(partitioned.groupBy("_range").agg(F.sum(value)).collect())
    offsets = accumulate(
        (totals.get(partition) or 0 for partition in range(max(totals, default=0))),
        initial=start,
    )
    # Encode the offsets as a single literal, regardless of the partition count.
    return split(lit(",".join(map(str, offsets))), ",").cast("array<bigint>")[
        col("_range")
    ]


def with_row_number_in_partition_order(
    df: DataFrame, output_col: str, after: int, is_counted: Column
) -> DataFrame:
    """Add consecutive row numbers, ordered by partition and then by position within the partition.

    Rows where ``is_counted`` is false must come last in their partition, and get a null row number.
    """
    position = monotonically_increasing_id().bitwiseAND(_POSITION_MASK)
    partitioned = materialize(
        df.withColumns({"_range": spark_partition_id(), "_position": position})
    )
    row_number = (
        _partition_offset(partitioned, is_counted.cast("int"), after)
        + col("_position")
        + 1
    )
    return partitioned.select(
        *df.columns, when(is_counted, row_number).alias(output_col)
    )


def with_row_number(
    df: DataFrame, order_by: Sequence[str], output_col: str, after: int = 0
) -> DataFrame:
    """Add consecutive row numbers sorted by ``order_by``, starting at ``after + 1``."""
    return with_row_number_in_partition_order(
        df.repartitionByRange(*order_by).sortWithinPartitions(*order_by),
        output_col,
        after,
        lit(True),
    )


def range_partition(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition ``df`` by ``order_by``. Materialize the result before ``with_running_total_over_ranges``."""
    return df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())


def with_running_total_over_ranges(
    partitioned: DataFrame,
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
    after: int,
) -> DataFrame:
    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    total = _partition_offset(partitioned, col(value_col), after) + F.sum(
        value_col
    ).over(window)
    return partitioned.withColumn(output_col, total).drop("_range")


def with_running_total(
    df: DataFrame,
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
    after: int = 0,
) -> DataFrame:
    """Add the running total of the integer column ``value_col``, including the current row and offset by ``after``."""
    return with_running_total_over_ranges(
        materialize(range_partition(df, order_by)),
        order_by,
        value_col,
        output_col,
        after,
    )
