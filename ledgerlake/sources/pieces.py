"""Read export files in bounded-size chunks so that a large file can be processed in parallel.

A line feed ends a record only outside quotes, and a task that starts mid-file does not know the quote state. Each block
is therefore probed under both states, the results are chained from the start of the file, and the file is split at the
first true record boundary of each block. This is the two-pass method described by Ge et al., "Speculative Distributed
CSV Data Parsing for Big Data Analytics" (2019). Files that fit in one chunk are read whole in a single pass.

A file stored in a table reaches one task as a single value. That task only splits it; other tasks parse the chunks.
"""

import io
import re
import sys
from codecs import BOM_UTF8
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lag,
    last,
    lead,
    least,
    lit,
    max_by,
    sequence,
    when,
)

from ledgerlake.scratch import materialize_with_metrics
from ledgerlake.session import shuffle_partitions
from ledgerlake.sources.landing import map_byte_ranges

PIECE_BYTES_SETTING = "spark.ledgerlake.pieceBytes"
_DEFAULT_PIECE_BYTES = 8 << 20
_BYTES_PER_TASK = 128 << 20
# Opening a file costs about as much as reading and parsing this many bytes.
_HEADER_READ_BYTES = 64 << 10

# A quote in the middle of a field is a literal; a leading quote opens a section that ends at the next unescaped quote.
_QUOTE_PATTERN = rb'(?<=[^;\n])"|"(?:[^"]++|"")*+"'
BALANCED_QUOTES_RE = re.compile(rb'(?:[^"]++|%b)*+' % _QUOTE_PATTERN)
_RECORD_RE = re.compile(rb'(?:[^"\n]++|%b)*+\n' % _QUOTE_PATTERN)
_EMPTY_LINES_RE = re.compile(rb"(?:\r?\n)*+")

_PROBE_SCHEMA = "cut_if_closed bigint, cut_if_open bigint, opens boolean, stays_open boolean, is_utf8 boolean"

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def get_piece_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(PIECE_BYTES_SETTING, str(_DEFAULT_PIECE_BYTES)))


def _probe_block(file: io.BufferedReader, block: dict) -> dict:
    """Find the first record offset and the final quote state of the lines that start in the block.

    ``cut_if_closed`` and ``opens`` assume they start outside quotes; ``cut_if_open`` and ``stays_open`` assume inside.
    """
    start, end = block["start"], block["end"]
    if start:
        file.seek(start - 1)
        file.readline(end - start + 1)
    first_line_offset = file.tell()
    lines = file.read(end - first_line_offset)
    if lines and not lines.endswith(b"\n"):
        lines += file.readline()
    continuation_match = _RECORD_RE.match(b'"' + lines)
    return {
        "cut_if_closed": first_line_offset if lines else None,
        "cut_if_open": (
            first_line_offset + continuation_match.end() - 1
            if continuation_match
            else None
        ),
        "opens": not BALANCED_QUOTES_RE.fullmatch(
            lines if start else lines.removeprefix(BOM_UTF8)
        ),
        "stays_open": not BALANCED_QUOTES_RE.fullmatch(b'"' + lines),
        "is_utf8": lines.decode(errors="ignore").encode() == lines,
    }


def _compute_byte_ranges(probes_df: DataFrame) -> DataFrame:
    """Compute record-aligned byte ranges. A file found to be unreadable yields a single range with ``fault`` set.

    A block preserves the quote state, flips it, or resets it to a fixed value. The state after a block is therefore
    the state after the last reset, toggled once for each flip since.
    """
    file_window = Window.partitionBy("file_name")
    running_window = file_window.orderBy("start")
    opens = col("opens")
    stays_open = col("stays_open")
    flips = col("flips")
    last_reset = last(
        when(opens == stays_open, opens.cast("int") + flips), ignorenulls=True
    ).over(running_window)
    fault = (
        when(count("fault").over(file_window) > 0, F.min("fault").over(file_window))
        .when(~bool_and("is_utf8").over(file_window), "bad_encoding")
        .when(max_by("ends_open", "start").over(file_window), "open_quote")
    )
    split_offset = (
        when(col("start") == 0, 0)
        .when(col("fault").isNotNull(), None)
        .when(lag("ends_open").over(running_window), col("cut_if_open"))
        .otherwise(col("cut_if_closed"))
    )
    return (
        probes_df.withColumn(
            "flips", count_if(opens & ~stays_open).over(running_window)
        )
        .withColumn("ends_open", (coalesce(last_reset, lit(0)) + flips) % 2 == 1)
        .withColumn("fault", fault)
        .withColumn("cut", split_offset)
        .filter(col("cut").isNotNull())
        .withColumns(
            {
                "start": col("cut"),
                "end": coalesce(lead("cut").over(running_window), "size_bytes"),
            }
        )
        .filter(col("start") < col("end"))
    )


def _read_header(file: io.BufferedReader) -> bytes:
    """Read the first record, skipping empty lines, and leave the file positioned at the next record."""
    if file.read(len(BOM_UTF8)) != BOM_UTF8:
        file.seek(0)
    header = next((line for line in file if line not in (b"\n", b"\r\n")), b"")
    while not BALANCED_QUOTES_RE.fullmatch(header) and (line := file.readline()):
        header += line
    return header


def _read_piece(file: io.BufferedReader, piece: dict) -> dict:
    if piece["end"] - piece["start"] == piece["size_bytes"]:
        return {"content": file.read(piece["size_bytes"])}
    header = _read_header(file)
    start = file.seek(max(piece["start"], file.tell()))
    return {"content": BOM_UTF8 + header + file.read(max(piece["end"] - start, 0))}


def read_files(listing_df: DataFrame, folder: str) -> DataFrame:
    """Read the listed files into ``file_name``, ``piece``, ``content`` and, for unreadable files, ``fault``.

    Each chunk includes the file's header and can be parsed on its own. ``piece`` is its zero-based byte offset.
    """
    spark = listing_df.sparkSession
    size = col("size_bytes")
    piece_bytes = get_piece_bytes(spark)
    listing_df, metrics = materialize_with_metrics(
        listing_df, work=F.sum(size + _HEADER_READ_BYTES), largest=F.max(size)
    )
    cost_bytes = metrics["work"] or _HEADER_READ_BYTES
    num_partitions = max(
        cost_bytes // _BYTES_PER_TASK,
        min(cost_bytes // _HEADER_READ_BYTES, spark.sparkContext.defaultParallelism),
    )

    def repartition_ranges(df: DataFrame) -> DataFrame:
        return df.repartition(num_partitions, "file_name", "start")

    ranges_df = listing_df.withColumns(
        {"start": lit(0).cast("bigint"), "end": size, "fault": lit(None).cast("string")}
    )
    if (metrics["largest"] or 0) > piece_bytes:
        blocks_df = (
            ranges_df.filter(size > piece_bytes)
            .withColumn("start", explode(sequence("start", size - 1, lit(piece_bytes))))
            .withColumn("end", least(col("start") + piece_bytes, size))
        )
        splits_df = _compute_byte_ranges(
            map_byte_ranges(
                repartition_ranges(blocks_df), folder, _probe_block, _PROBE_SCHEMA
            )
        )
        ranges_df = ranges_df.filter(size <= piece_bytes).union(
            splits_df.select(*ranges_df.columns)
        )
    chunks_df = map_byte_ranges(
        repartition_ranges(ranges_df), folder, _read_piece, "content binary"
    )
    return chunks_df.select(
        "file_name", col("start").alias("piece"), "fault", "content"
    )


def _split_content(content: bytes, piece_bytes: int) -> Iterator[bytes]:
    """Yield record-aligned chunks, each prefixed with the header. Content after an unclosed quote is not split."""
    content = content.removeprefix(BOM_UTF8)
    header = _RECORD_RE.match(content, _EMPTY_LINES_RE.match(content).end())
    if not header:
        yield BOM_UTF8 + content
        return
    start = header.end()
    while (line_end := content.find(b"\n", start + piece_bytes)) >= 0:
        last_record = _RECORD_RE.match(
            content, BALANCED_QUOTES_RE.match(content, start, line_end).end()
        )
        if not last_record:
            break
        yield BOM_UTF8 + header[0] + content[start : last_record.end()]
        start = last_record.end()
    yield BOM_UTF8 + header[0] + content[start:]


def split_file_contents(files_df: DataFrame) -> DataFrame:
    """Split each file's ``content`` into ``file_name``, ``piece`` and ``content`` rows, repartitioned across tasks."""
    piece_bytes = get_piece_bytes(files_df.sparkSession)

    def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (file for batch in batches for file in batch.to_struct_array()):
            for index, chunk in enumerate(
                _split_content(file["content"].as_py(), piece_bytes)
            ):
                yield pa.record_batch(
                    {
                        "file_name": [file["file_name"].as_py()],
                        "piece": [index],
                        "content": [chunk],
                    }
                )

    chunks_df = files_df.select("file_name", "content").mapInArrow(
        split_batches, "file_name string, piece bigint, content binary"
    )
    return chunks_df.repartition(
        shuffle_partitions(files_df.sparkSession), "file_name", "piece"
    )
