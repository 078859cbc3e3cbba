"""Recommended Spark session configuration. These settings affect performance, not job results."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Lookup joins rely on adaptive query execution (AQE) to broadcast based on runtime size and split skewed partitions.
# These settings are applied to intermediate and warehouse table writes regardless of the session's configuration.
SKEW_JOIN_SETTINGS = {
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

SETTINGS = SKEW_JOIN_SETTINGS | {
    "spark.sql.adaptive.enabled": "true",
    # Streaming state is never evicted, so store it on disk with RocksDB instead of on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Loads and micro-batches repeat the same plans. A shared class loader and larger codegen cache avoid recompilation.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_ROWS_PER_TASK = 500_000


def build_session(
    name: str = "ledgerlake", settings: dict[str, str] | None = None
) -> SparkSession:
    """Master, memory and ``spark.checkpoint.dir`` come from ``spark-submit`` or from ``settings``."""
    return (
        SparkSession.builder.appName(name)
        .config(map=SETTINGS | (settings or {}))
        .getOrCreate()
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions.

    Passing this explicitly to ``repartition`` stops AQE from coalescing small partitions that are expensive to process.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def partitions_for_row_count(spark: SparkSession, rows: int) -> int:
    """Return a partition count that scales with ``rows``, keeping per-task sorts and aggregations bounded."""
    return max(shuffle_partitions(spark), rows // _ROWS_PER_TASK + 1)


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
