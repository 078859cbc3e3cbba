"""Pre-load checks on the export files in the landing folder."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    array_join,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    lit,
    regexp_extract,
    regexp_replace,
    row_number,
    split,
    struct,
    transform,
    when,
)

from ledgerlake.operators.joins import null_safe_join
from ledgerlake.operators.numbering import with_row_number
from ledgerlake.plans.bronze import new_files
from ledgerlake.schema import HEADERS, RAW_COLUMNS
from ledgerlake.scratch import materialize, materialize_with_metrics
from ledgerlake.sources.exports import (
    READABLE_STATUSES,
    decode_utf8,
    build_file_report,
    parse_lines,
    aggregate_piece_stats,
)
from ledgerlake.sources.landing import is_export
from ledgerlake.warehouse.store import Warehouse

_FIRST_LINE_PATTERN = r"\A(?:\r?\n)*+((?:[^\r\n]++|\r(?!\n))*+)"

# Ordered from narrowest to widest; a column is inferred as the first type that fits all its values.
_INFERRED_TYPES = ("empty", "integer", "float", "text")


def build_load_queue(listing: DataFrame, loaded_files: DataFrame) -> DataFrame:
    """Return the listed exports that are not in ``loaded_files``, with their ``load_order`` and total count."""
    queue = with_row_number(
        new_files(listing, loaded_files), ["file_name"], "load_order"
    )
    return queue.withColumn("new_files", lit(queue.count()).cast("bigint"))


def quarantine_files(warehouse: Warehouse, pieces: DataFrame) -> DataFrame:
    """Store the unreadable exports with the reason in ``ops.quarantined_files``, and return every file's status."""
    report = materialize(build_file_report(aggregate_piece_stats(parse_lines(pieces))))
    unreadable = report.where(~col("status").isin(*READABLE_STATUSES, "not_csv"))
    warehouse.store(
        "ops.quarantined_files",
        unreadable.select("file_name", col("status").alias("reason")),
    )
    return report


def audit_headers(files: DataFrame) -> DataFrame:
    """Report missing, extra and reordered columns for each export.

    The header is read as plain text, so files with malformed records are still audited.
    """
    first_line = regexp_extract(decode_utf8(col("content")), _FIRST_LINE_PATTERN, 1)
    unquoted = transform(
        split(first_line, ";"),
        lambda name: regexp_replace(name, r'(?s)\A"(.*)"\z', "$1"),
    )
    exports = files.where(is_export(col("file_name")))
    headers = materialize(
        exports.select(
            "file_name",
            when(first_line != "", array_join(unquoted, ";")).alias("header"),
        )
    )
    headers = headers.where(col("header").isNotNull())

    actual = split("header", ";")
    expected = lit(HEADERS)
    layouts = (
        headers.groupBy("header")
        .agg(count("*").alias("same_header_files"))
        .withColumns(
            {
                "missing_columns": array_join(array_except(expected, actual), ";"),
                "extra_columns": array_join(
                    F.filter(actual, lambda name: ~name.isin(HEADERS)), ";"
                ),
                "reordered": array_intersect(actual, expected)
                != array_intersect(expected, actual),
            }
        )
    )
    matched_count = layouts.select(
        explode(array_intersect(expected, actual)).alias("name")
    ).agg(count_distinct("name"))
    return null_safe_join(headers, layouts, ["header"]).select(
        "file_name",
        "missing_columns",
        "extra_columns",
        "reordered",
        "same_header_files",
        (matched_count.scalar() == len(HEADERS)).alias("batch_complete"),
    )


def preview_records(pieces: DataFrame, limit: int = 5) -> DataFrame:
    """Return the first records in load order, with total counts of records and non-empty files, in a single pass."""
    head_records = collect_list(
        when(col("line_no").between(1, limit), struct("line_no", *RAW_COLUMNS))
    )
    piece_stats, totals = materialize_with_metrics(
        aggregate_piece_stats(parse_lines(pieces), head_records.alias("leading")).where(
            col("status") == "ok"
        ),
        total_rows=F.sum("piece_records"),
        total_files=count_if(col("piece") == 0),
    )
    load_order = ["source_file", "piece", "line_no"]
    records = piece_stats.select(
        col("file_name").alias("source_file"), "piece", inline("leading")
    )
    first_records = records.orderBy(*load_order).limit(limit)
    return first_records.select(
        row_number().over(Window.orderBy(*load_order)).alias("preview_no"),
        "source_file",
        *RAW_COLUMNS,
        *(
            lit(totals[name]).cast("bigint").alias(name)
            for name in ("total_rows", "total_files")
        ),
    )


def _narrowest_type(value: Column) -> Column:
    """Return the index in ``_INFERRED_TYPES`` of the narrowest type that fits the value."""
    return (
        when(value.isNull(), _INFERRED_TYPES.index("empty"))
        .when(
            ~value.rlike(r"\A-?[0-9]++(?:\.[0-9]++)?\z"), _INFERRED_TYPES.index("text")
        )
        .when(value.contains("."), _INFERRED_TYPES.index("float"))
        .otherwise(_INFERRED_TYPES.index("integer"))
    )


def column_type_drift(pieces: DataFrame) -> DataFrame:
    """Infer column types for each readable file and count the files per column and type, in a single pass.

    Integer columns that contain nulls are inferred as floats, as in pandas.
    """
    column_stats = [
        struct(
            F.max(_narrowest_type(col(name))).alias("widest"),
            count(name).alias("values"),
        ).alias(name)
        for name in RAW_COLUMNS
    ]
    file_stats = (
        parse_lines(pieces)
        .where((col("line_no") > 0) | col("fault").isNotNull())
        .groupBy("file_name")
        .agg(count("*").alias("records"), count("fault").alias("faults"), *column_stats)
        .where(col("faults") == 0)
    )
    widest = lit(list(_INFERRED_TYPES))[col("seen.widest")]
    inferred = when(
        (widest == "integer") & (col("seen.values") < col("records")), "float"
    ).otherwise(widest)
    max_file_count = F.max("file_count").over(Window.partitionBy("column_name"))
    return (
        file_stats.unpivot(["file_name", "records"], RAW_COLUMNS, "column_name", "seen")
        .groupBy("column_name", inferred.alias("inferred_type"))
        .agg(
            count("*").alias("file_count"),
            F.sum("records").alias("record_count"),
            F.min("file_name").alias("first_file"),
        )
        .withColumn("is_commonest", col("file_count") == max_file_count)
    )
