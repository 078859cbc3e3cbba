"""Exact medians of groups too large to sort in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from ledgerlake.operators.joins import null_safe_join
from ledgerlake.operators.ordered import OrderedGroups, running_sum
from ledgerlake.scratch import materialize


def median_summary(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the ``count``, ``low``, ``high`` and ``median`` of the non-null values in each group.

    For an even count, the median is the mean of the two middle values. Decimal input gives a decimal median.
    Values are pre-aggregated into frequencies before the shuffle, and the median is located by cumulative count.
    """
    non_null_df = df.filter(col(value_col).isNotNull())
    frequencies = materialize(
        non_null_df.groupBy(*keys, value_col).agg(count("*").alias("_copies"))
    )
    groups = OrderedGroups.of(frequencies, keys, [value_col])
    ranked = groups.accumulate(_through=running_sum(col("_copies"))).rows
    if groups.is_split:
        ranked = null_safe_join(
            ranked,
            frequencies.groupBy(*keys).agg(F.sum("_copies").alias("_count")),
            keys,
        )
    else:
        ranked = ranked.withColumn(
            "_count", F.sum("_copies").over(Window.partitionBy(*keys))
        )
    lower_median = F.min(when(col("_through") * 2 >= col("_count"), col(value_col)))
    upper_median = F.min(when(col("_through") * 2 > col("_count"), col(value_col)))
    return ranked.groupBy(*keys).agg(
        F.sum("_copies").alias("count"),
        F.min(value_col).alias("low"),
        F.max(value_col).alias("high"),
        ((lower_median + upper_median) / 2).alias("median"),
    )
