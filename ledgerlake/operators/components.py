"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never exceeds
that of the input, and a chain of n nodes converges in about log n iterations. Neighbours are aggregated with ``min`` and
joined back, never collected, so there is no limit on node degree.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    stack,
    when,
)

from ledgerlake.operators.joins import null_safe_join
from ledgerlake.scratch import materialize


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    min_parents = edges.groupBy(col("node").alias("parent")).agg(
        F.min("parent").alias("lowest")
    )
    return null_safe_join(edges, min_parents, ["parent"]).select(
        "node", coalesce("lowest", "parent").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("lowest"))
    child = when(col("parent") == col("lowest"), col("node")).otherwise(col("parent"))
    return (
        null_safe_join(edges, min_parents, ["node"])
        .select(child.alias("node"), col("lowest").alias("parent"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child has exactly one parent and every parent is a root."""
    endpoints = edges.select(
        stack(lit(2), "node", lit(True), "parent", lit(False)).alias("end", "is_child")
    )
    degrees = endpoints.groupBy("end").agg(
        count_if("is_child").alias("parents"), count("*").alias("edges")
    )
    return degrees.filter((col("parents") > 0) & (col("edges") > 1)).isEmpty()


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the minimum node in its component.

    ``input_edges`` must have two columns of the same orderable type, one per endpoint.
    """
    endpoint_cols = input_edges.columns
    edges = input_edges.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("parent")
    )
    edges = materialize(edges.filter(col("node") != col("parent")).distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.withColumnRenamed("parent", "root")
