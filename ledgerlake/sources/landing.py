"""List, read and write files in the landing folder from Spark tasks.

Spark's built-in file sources skip empty files and names starting with '_' or '.', treat '[' as a glob pattern, and
cannot prune files based on a join. This module exposes the listing as a DataFrame, so it can be anti-joined against
already loaded file names and only new files are read.
"""

import io
import sys
import uuid
from collections.abc import Callable
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerlake.sources.folders import FileSystemClient

_NAMES_PER_BATCH = 100_000
_BYTES_PER_BATCH = 16 << 20
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def is_export(file_name: Column) -> Column:
    return file_name.endswith(".csv")


def resolve_filesystem(qualified_path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified path to an Arrow file system and the path within it."""
    scheme, _, path = qualified_path.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(path, safe='/:@')}"
    )


def list_files_per_row(df: DataFrame, folder: str) -> DataFrame:
    """List ``folder`` non-recursively once per row of ``df``, as ``file_name``, ``size_bytes`` and ``modified_ns``."""
    filesystem, path = resolve_filesystem(
        FileSystemClient(df.sparkSession).qualify(folder)
    )

    def generate_listings(batches):
        for _ in range(sum(batch.num_rows for batch in batches)):
            entries = filesystem.get_file_info(
                fs.FileSelector(path, allow_not_found=True)
            )
            if files := [
                (entry.base_name, entry.size, entry.mtime_ns or 0)
                for entry in entries
                if entry.is_file
            ]:
                listing = pa.table(
                    [*map(list, zip(*files))],
                    ["file_name", "size_bytes", "modified_ns"],
                )
                yield from listing.to_batches(_NAMES_PER_BATCH)

    return df.mapInArrow(
        generate_listings, "file_name string, size_bytes bigint, modified_ns bigint"
    )


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the files in ``folder`` non-recursively. Return an empty DataFrame if it does not exist."""
    return list_files_per_row(spark.range(1, numPartitions=1), folder)


def map_byte_ranges(
    ranges_df: DataFrame,
    folder: str,
    read_fn: Callable[[io.BufferedReader, dict], dict],
    columns_ddl: str,
) -> DataFrame:
    """Apply ``read_fn(file, row)`` to each byte range (``start`` to ``end``), adding the columns in ``columns_ddl``.

    Rows that already have a ``fault`` pass through unread. ``fault`` is set to 'io_error' plus the error message if a
    file cannot be read or its size has changed since it was listed, which indicates that it is still being written.
    """
    filesystem, path = resolve_filesystem(
        FileSystemClient(ranges_df.sparkSession).qualify(folder)
    )
    schema = StructType(
        ranges_df.schema.fields + StructType.fromDDL(columns_ddl).fields
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def read_range(row):
        try:
            with filesystem.open_input_file(f"{path}/{row['file_name']}") as file:
                if file.size() != row["size_bytes"]:
                    raise OSError("The file has changed since it was listed")
                return read_fn(io.BufferedReader(file), row)
        except OSError as error:
            return {"fault": f"io_error: {error}"}

    def read_batches(batches):
        buffered_rows, buffered_bytes = [], 0
        for row in (row for batch in batches for row in batch.to_pylist()):
            buffered_rows.append(row if row["fault"] else row | read_range(row))
            buffered_bytes += row["end"] - row["start"]
            if buffered_bytes >= _BYTES_PER_BATCH:
                yield pa.RecordBatch.from_pylist(buffered_rows, arrow_schema)
                buffered_rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffered_rows, arrow_schema)

    return ranges_df.mapInArrow(read_batches, schema)


def write_files_atomically(files_df: DataFrame, folder: str) -> None:
    """Write each row's ``content`` to ``folder`` under its ``file_name``.

    Each file is written to a temporary path in a subfolder and then renamed, so watchers never see a partial file and
    task retries are idempotent.
    """
    filesystem, path = resolve_filesystem(
        FileSystemClient(files_df.sparkSession).qualify(folder)
    )
    filesystem.create_dir(f"{path}/_incoming")

    def write_batches(batches):
        for batch in batches:
            for name, content in zip(
                batch.column("file_name").to_pylist(), batch.column("content")
            ):
                if "/" in name:
                    raise ValueError(f"Not a bare file name: {name!r}")
                temp_path = f"{path}/_incoming/{uuid.uuid4().hex}"
                with filesystem.open_output_stream(temp_path, compression=None) as file:
                    file.write(content.as_buffer())
                filesystem.move(temp_path, f"{path}/{name}")
            yield batch.select(["file_name"])

    written_df = files_df.select("file_name", "content").mapInArrow(
        write_batches, "file_name string"
    )
    written_df.write.format("noop").mode("overwrite").save()
