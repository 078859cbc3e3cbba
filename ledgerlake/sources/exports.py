"""Parse semicolon-delimited export files into records.

Spark's CSV reader maps columns by position across files and tolerates invalid encodings and malformed quotes. Exports
have differing headers, and a malformed file must be rejected entirely. This module therefore splits the content with
built-in string functions and resolves column positions from each file's header.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_position,
    bit_or,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    format_string,
    get,
    length,
    lit,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    replace,
    size,
    split,
    substring_index,
    transform,
    try_element_at,
    try_validate_utf8,
    when,
)

from ledgerlake.operators.numbering import (
    range_partition,
    with_running_total_over_ranges,
)
from ledgerlake.schema import HEADERS, NULL_MARKERS, RAW_COLUMNS
from ledgerlake.scratch import materialize, materialize_with_metrics
from ledgerlake.sources.landing import is_export, list_files
from ledgerlake.sources.pieces import split_file_contents, get_piece_bytes, read_files

log = logging.getLogger(__name__)

# Error codes in order of precedence. A file's status is the first that applies, or else one of READABLE_STATUSES.
FILE_ERROR_CODES = (
    "not_csv",
    "io_error",
    "bad_encoding",
    "empty",
    "open_quote",
    "long_record",
)
READABLE_STATUSES = ("ok", "header_only")

_PIECE_KEY = ["file_name", "piece"]
_MAX_BROADCAST_PIECES = 100_000

# All quantifiers are possessive, which keeps matching linear and avoids stack overflows on long fields.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_LITERAL_QUOTE_PATTERN = r'(?<=[^;\n])"'
_NEXT_LINE_PATTERN = rf'\G(?:\r?\n)*+((?:[^"\r\n]++|\r(?!\n)|{_LITERAL_QUOTE_PATTERN}|"{_QUOTED_CONTENT_PATTERN}"?+)++)'
_BALANCED_QUOTES_PATTERN = (
    rf'\A(?:[^"]++|{_LITERAL_QUOTE_PATTERN}|"{_QUOTED_CONTENT_PATTERN}")*+\z'
)
_NEXT_FIELD_PATTERN = rf';((?:"{_QUOTED_CONTENT_PATTERN}"?+)?+[^;]*+)'
_QUOTED_FIELD_PATTERN = rf'(?s)\A"({_QUOTED_CONTENT_PATTERN})"?+(.*)'


def decode_utf8(content: Column) -> Column:
    """Decode ``content`` as UTF-8 and strip the byte-order mark. Return null for invalid UTF-8."""
    text = try_validate_utf8(content.cast("string"))
    return regexp_replace(text, "\\A\ufeff", "")


def split_archived_files(archive: DataFrame) -> DataFrame:
    """Split a table of ``file_name`` and ``content`` into pieces: several per large export, one per other file.

    Parsing is CPU-intensive, so a table with fewer Parquet files than cores is repartitioned first. Otherwise only the
    pieces of large exports are shuffled.
    """
    spark = archive.sparkSession
    is_large = is_export(col("file_name")) & (
        coalesce(length("content"), lit(0)) > get_piece_bytes(spark)
    )
    unsplit_df = archive.filter(~is_large).select(
        "file_name", lit(0).cast("bigint").alias("piece"), "content"
    )
    if len(archive.inputFiles()) < (
        parallelism := spark.sparkContext.defaultParallelism
    ):
        unsplit_df = unsplit_df.repartition(parallelism, "file_name")
    return unsplit_df.union(split_file_contents(archive.filter(is_large))).withColumn(
        "fault", lit(None).cast("string")
    )


def _unquote_field(field: Column) -> Column:
    unescaped = replace(
        regexp_extract(field, _QUOTED_FIELD_PATTERN, 1), lit('""'), lit('"')
    )
    return when(
        field.startswith('"'),
        concat(unescaped, regexp_extract(field, _QUOTED_FIELD_PATTERN, 2)),
    ).otherwise(field)


def _split_fields(line: Column) -> Column:
    parsed_fields = transform(
        regexp_extract_all(concat(lit(";"), line), lit(_NEXT_FIELD_PATTERN)),
        _unquote_field,
    )
    return when(line.contains('"'), parsed_fields).otherwise(split(line, ";"))


def _split_lines(pieces: DataFrame) -> DataFrame:
    """Split each piece into lines and extract its header. Set ``fault`` if the piece cannot be split."""
    is_csv = is_export(col("file_name"))
    lines = col("lines")
    error = (
        when(~is_csv, "not_csv")
        .when(lines.isNull(), coalesce("fault", lit("bad_encoding")))
        .when(size(lines) == 0, "empty")
        .when(
            ~try_element_at(lines, lit(-1)).rlike(_BALANCED_QUOTES_PATTERN),
            "open_quote",
        )
    )
    all_lines = regexp_extract_all(decode_utf8(col("content")), lit(_NEXT_LINE_PATTERN))
    return pieces.withColumn("lines", when(is_csv, all_lines)).select(
        "file_name",
        "piece",
        lines,
        error.alias("fault"),
        _split_fields(get(lines, 0)).alias("header"),
    )


def parse_lines(pieces: DataFrame) -> DataFrame:
    """Parse pieces into one row per line, mapping fields to columns by header and recording any error in ``fault``.

    ``line_no`` 0 is the header row. Bit i of its ``columns_found`` bitmask is set if the i-th expected column is
    present. A piece that cannot be split produces only that row.
    """
    fields = col("fields")
    width = col("width")
    positions = col("places")
    column_bits = transform(
        positions,
        lambda pos, index: when(pos >= 0, F.pow(2, index).cast("int")).otherwise(0),
    )
    header_positions = transform(
        lit(HEADERS), lambda name: array_position("header", name).cast("int") - 1
    )
    lines_df = (
        _split_lines(pieces)
        .withColumns({"width": size("header"), "places": header_positions})
        .withColumn(
            "columns_found", aggregate(column_bits, lit(0), lambda acc, bit: acc + bit)
        )
        .select(
            "*",
            posexplode_outer(when(col("fault").isNull(), col("lines"))).alias(
                "line_no", "line"
            ),
        )
        .withColumn("fields", _split_fields(col("line")))
    )

    def get_field_value(index: int) -> Column:
        text = get(fields, positions[index])
        return when(~text.isin(*NULL_MARKERS), text)

    has_extra_values = (size(fields) > width) & (
        array_join(F.slice(fields, width + 1, size(fields)), "") != ""
    )
    return lines_df.select(
        "file_name",
        "piece",
        coalesce("line_no", lit(0)).alias("line_no"),
        coalesce("fault", when(has_extra_values, "long_record")).alias("fault"),
        "columns_found",
        (size(fields) < width).alias("is_short"),
        *(
            get_field_value(index).alias(column)
            for index, column in enumerate(RAW_COLUMNS)
        ),
    )


def aggregate_piece_stats(lines_df: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Aggregate parsed lines into one row of statistics per piece.

    Each row has the piece's record count (``piece_records``), its record offset in the file (``records_before``) and
    any ``extra_aggregates``, plus the file-level ``status``, ``record_count`` and ``short_records``. File-level counts
    are null for unreadable files.
    """
    error_codes = lit(list(FILE_ERROR_CODES))
    piece_stats_df = lines_df.groupBy("file_name", "piece").agg(
        F.min(
            array_position(error_codes, substring_index("fault", ":", 1)).cast("int")
        ).alias("fault_no"),
        F.min(regexp_substr("fault", lit("(?s)(?<=: ).*"))).alias("read_error"),
        F.min(when(col("fault") == "long_record", col("line_no"))).alias(
            "long_record_no"
        ),
        F.max("line_no").alias("piece_records"),
        count_if("is_short").alias("short_records"),
        F.max("columns_found").alias("columns_found"),
        *extra_aggregates,
    )
    file_window = Window.partitionBy("file_name")
    error_code = get(error_codes, F.min("fault_no").over(file_window) - 1)
    record_count = F.sum("piece_records").over(file_window)
    return piece_stats_df.withColumns(
        {
            "status": coalesce(
                error_code, when(record_count == 0, "header_only").otherwise("ok")
            ),
            "record_count": when(error_code.isNull(), record_count),
            "short_records": when(
                error_code.isNull(), F.sum("short_records").over(file_window)
            ),
            "records_before": F.sum("piece_records").over(file_window.orderBy("piece"))
            - col("piece_records"),
            "read_error": F.min("read_error").over(file_window),
        }
    ).withColumn(
        "long_record_no",
        F.min(col("records_before") + col("long_record_no")).over(file_window),
    )


def build_file_report(piece_stats_df: DataFrame) -> DataFrame:
    """Return each file's ``status``, with total and short record counts for readable files."""
    return piece_stats_df.filter(col("piece") == 0).select(
        "file_name", "status", "record_count", "short_records"
    )


@dataclass(frozen=True)
class ScanSummary:
    """Summary metrics for an export scan.

    ``unopened_files`` counts the unreadable files that failed with an I/O error.
    ``missing_headers`` lists the expected columns that are absent from every readable file.
    """

    files: int
    unreadable_files: int
    unopened_files: int
    records: int
    missing_headers: tuple[str, ...]


class ExportScan:
    """Parses and materializes export pieces once, so the records and the file report are always consistent."""

    def __init__(self, pieces: DataFrame):
        is_first_piece = col("piece") == 0
        is_readable = col("status").isin(*READABLE_STATUSES)
        self._lines = materialize(parse_lines(pieces))
        self._tallies, metrics = materialize_with_metrics(
            range_partition(aggregate_piece_stats(self._lines), _PIECE_KEY),
            pieces=count("*"),
            files=count_if(is_first_piece),
            unreadable=count_if(is_first_piece & ~is_readable),
            unopened=count_if(is_first_piece & (col("status") == "io_error")),
            records=coalesce(F.sum(when(is_readable, col("piece_records"))), lit(0)),
            columns_found=bit_or(when(is_readable, col("columns_found"))),
            example=F.min(
                when(~is_readable, format_string("%s (%s)", "file_name", "status"))
            ),
        )
        self._is_broadcast = metrics["pieces"] <= _MAX_BROADCAST_PIECES
        header_mask = metrics["columns_found"]
        readable_count = metrics["files"] - metrics["unreadable"]
        missing_headers = tuple(
            header
            for index, header in enumerate(HEADERS)
            if readable_count and not header_mask >> index & 1
        )
        self.summary = ScanSummary(
            *(metrics[name] for name in ("files", "unreadable", "unopened", "records")),
            missing_headers,
        )
        log.info(
            "Read %d records from %d of %d files",
            metrics["records"],
            readable_count,
            metrics["files"],
        )
        if metrics["unreadable"]:
            log.warning(
                "Skipped %d unreadable files, the first being %s",
                metrics["unreadable"],
                metrics["example"],
            )

    @property
    def report(self) -> DataFrame:
        return build_file_report(self._tallies)

    @property
    def outcomes(self) -> DataFrame:
        """Each file's ``status`` and ``record_count``, with the ``read_error`` or first ``long_record_no`` if any."""
        files_df = self._tallies.filter(col("piece") == 0)
        return files_df.select(
            "file_name", "status", "record_count", "read_error", "long_record_no"
        )

    @property
    def records(self) -> DataFrame:
        """Data records from readable files as raw strings, numbered from 1 within each ``source_file``."""
        return self._records_of(self._loadable_pieces())

    def numbered_records(self, id_column: str, after: int) -> DataFrame:
        """Return the records with a sequential ``id_column`` from ``after + 1``, ordered by file name and position.

        Only the pieces are sorted: each ID is the record's line number offset by the running total of preceding pieces.
        """
        pieces = with_running_total_over_ranges(
            self._loadable_pieces(), _PIECE_KEY, "piece_records", "through", after
        )
        record_id = col("through") - col("piece_records") + col("line_no")
        return self._records_of(pieces, record_id.alias(id_column))

    def _loadable_pieces(self) -> DataFrame:
        return self._tallies.filter(col("status") == "ok")

    def _records_of(self, pieces: DataFrame, *extra_columns: Column) -> DataFrame:
        """Return the records of ``pieces``, broadcasting ``pieces`` when it is small enough to avoid a shuffle."""
        pieces = (broadcast(pieces) if self._is_broadcast else pieces).drop(
            "columns_found"
        )
        records_df = self._lines.filter(col("line_no") > 0).join(pieces, _PIECE_KEY)
        record_no = col("records_before") + col("line_no")
        return records_df.select(
            col("file_name").alias("source_file"),
            record_no.alias("record_no"),
            *extra_columns,
            *RAW_COLUMNS,
        )


def scan_folder(
    spark: SparkSession, folder: str, file_names: Sequence[str] | None = None
) -> ExportScan:
    """Scan all exports in ``folder``, or only ``file_names`` if given. Missing files are reported as unreadable."""
    return ExportScan(read_exports(spark, folder, file_names))


def read_exports(
    spark: SparkSession, folder: str, file_names: Sequence[str] | None = None
) -> DataFrame:
    """Read all exports in ``folder`` as pieces, or only ``file_names`` if given."""
    listing_df = list_files(spark, folder)
    if file_names is not None:
        requested_df = spark.createDataFrame(
            [(name,) for name in set(file_names)], "file_name string"
        )
        listing_df = requested_df.join(listing_df, "file_name", "left").fillna(
            {"size_bytes": 0}
        )
    return read_files(listing_df.filter(is_export(col("file_name"))), folder)
