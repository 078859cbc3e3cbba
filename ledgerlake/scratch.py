"""Working folders under ``spark.checkpoint.dir``, where they outlive any executor."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from ledgerlake.session import SKEW_JOIN_SETTINGS, settings
from ledgerlake.sources.folders import FileSystemClient

# Upstream shuffle files are no longer needed once a table is written.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_intermediate_paths: ContextVar[list[str] | None] = ContextVar(
    "intermediates", default=None
)


def is_local_mode(spark: SparkSession) -> bool:
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerlake-"))
    return sc.getCheckpointDir()


def shared_folder(spark: SparkSession, name: str) -> str:
    return FileSystemClient(spark).qualify(f"{_shared_root(spark)}/ledgerlake/{name}")


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared scratch directory."""
    return shared_folder(spark, f"{prefix}-{uuid.uuid4().hex}")


def _intermediate_folder(spark: SparkSession) -> str:
    path = new_folder(spark, "intermediate")
    if (tracked_paths := _intermediate_paths.get()) is not None:
        tracked_paths.append(path)
    return path


def _write_and_read_back(rows: DataFrame, path: str, spark: SparkSession) -> DataFrame:
    with settings(rows.sparkSession, SKEW_JOIN_SETTINGS | _SHUFFLE_CLEANUP_SETTINGS):
        rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to Parquet on shared storage and read it back, using the ``spark`` session if given.

    This truncates the lineage, keeps non-deterministic values stable across retries, and gives the optimizer
    accurate size statistics.
    """
    spark = spark or rows.sparkSession
    return _write_and_read_back(rows, _intermediate_folder(spark), spark)


def attach_observation(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, Observation]:
    """Attach an ``Observation`` that computes ``aggregates`` while ``rows`` is written, avoiding a second pass."""
    observation = Observation()
    return (
        rows.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        ),
        observation,
    )


def materialize_with_metrics(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and return the result along with the ``aggregates`` computed over all rows."""
    observed_df, observation = attach_observation(rows, **aggregates)
    return materialize(observed_df), observation.get


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Track the tables written by ``materialize`` in this context and delete them on exit."""
    tracked_paths: list[str] = []
    token = _intermediate_paths.set(tracked_paths)
    try:
        yield
    finally:
        _intermediate_paths.reset(token)
        fs_client = FileSystemClient(spark)
        for path in tracked_paths:
            fs_client.remove(path)


def materialize_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute``, then delete any intermediate tables that ``compute`` created."""
    path = _intermediate_folder(spark)
    with temporary_tables(spark):
        return _write_and_read_back(compute(), path, spark)
