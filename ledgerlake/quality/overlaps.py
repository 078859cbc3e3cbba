"""Checks for issues that loading by file name misses: bookings duplicated across exports, and coverage gaps."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    least,
    lit,
    pmod,
    sequence,
    struct,
    unix_date,
    when,
    xxhash64,
)

from ledgerlake.functions.bookings import fingerprint, drop_nulls
from ledgerlake.operators.joins import null_safe_join
from ledgerlake.operators.ordered import OrderedGroups, running_sum
from ledgerlake.schema import BOOKING_COLUMNS, RAW_COLUMNS, STAGING
from ledgerlake.scratch import materialize

_FILES_PER_TILE = 256


def _file_set_signature(seed: int) -> Column:
    """Aggregate a row fingerprint's files and copy counts into an order-independent sum of 64-bit hashes."""
    return F.sum(xxhash64(lit(seed), "source_file", "copies").cast("decimal(20,0)"))


def _assign_tiles(content_files: DataFrame, side: str, other_side: str) -> DataFrame:
    """Salt the self-join by hashing each file to a grid row or column, spreading a hot key's pairs across tasks."""
    tiles_per_side = ceil(col("files") / _FILES_PER_TILE)
    return content_files.select(
        "content",
        "contents",
        col("source_file").alias(f"file_{side}"),
        col("copies").alias(f"copies_{side}"),
        pmod(xxhash64("source_file"), tiles_per_side).alias(f"tile_{side}"),
        explode(sequence(lit(0), tiles_per_side - 1)).alias(f"tile_{other_side}"),
    )


def find_overlapping_files(bronze: DataFrame) -> DataFrame:
    """Find pairs of files that share rows, and classify each pair as identical, contained or overlapping.

    Row fingerprints with the same files and copy counts are collapsed before the self-join. Many copies of an export
    therefore generate their pairs once rather than once per row, and every generated pair appears in the result.
    """
    copy_counts = materialize(
        drop_nulls(bronze, "source_file")
        .groupBy(fingerprint(*RAW_COLUMNS).alias("content"), "source_file")
        .agg(count("*").alias("copies"))
    )
    content_groups = (
        copy_counts.groupBy("content")
        .agg(
            count("*").alias("files"),
            struct(_file_set_signature(1), _file_set_signature(2)).alias("holders"),
        )
        .filter(col("files") > 1)
        .groupBy("files", "holders")
        .agg(F.min("content").alias("content"), count("*").alias("contents"))
    )
    content_files = null_safe_join(
        copy_counts, content_groups.drop("holders"), ["content"], "inner"
    )
    join_keys = ["content", "contents", "tile_a", "tile_b"]
    # Use a fixed partition count: coalescing by input size would ignore the join's fan-out.
    partitions = int(bronze.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = (
        _assign_tiles(content_files, "a", "b")
        .repartition(partitions, *join_keys)
        .join(
            _assign_tiles(content_files, "b", "a").repartition(partitions, *join_keys),
            join_keys,
        )
        .filter(col("file_a") < col("file_b"))
        .groupBy("file_a", "file_b")
        .agg(
            F.sum(least("copies_a", "copies_b") * col("contents")).alias("shared_rows")
        )
    )
    for side in "ab":
        row_counts = copy_counts.groupBy(col("source_file").alias(f"file_{side}")).agg(
            F.sum("copies").alias(f"rows_{side}")
        )
        pairs = null_safe_join(pairs, row_counts, [f"file_{side}"])
    covers_a, covers_b = (
        col("shared_rows") == col(count_col) for count_col in ("rows_a", "rows_b")
    )
    kind = (
        when(covers_a & covers_b, "identical")
        .when(covers_a | covers_b, "contained")
        .otherwise("overlapping")
    )
    return pairs.withColumn("overlap_kind", kind)


def deduplicate_reexports(staging: DataFrame) -> DataFrame:
    """Deduplicate bookings across files, keeping each one's highest per-file count and adding ``copies_dropped``.

    Identical rows within a file are separate bookings, so each gets an occurrence number. The earliest loaded row is
    kept for each booking and occurrence number.
    """
    within_file = OrderedGroups.of(
        staging, [*BOOKING_COLUMNS, "source_file"], ["stg_transaction_id"]
    )
    numbered = within_file.accumulate(occurrence_no=running_sum(lit(1))).rows
    first_loaded = F.min(
        struct("loaded_at", "stg_transaction_id", "bronze_raw_id", "source_file")
    )
    return (
        numbered.groupBy(*BOOKING_COLUMNS, "occurrence_no")
        .agg(first_loaded.alias("kept"), (count("*") - 1).alias("copies_dropped"))
        .select("*", "kept.*")
        .select(*STAGING.columns, "occurrence_no", "copies_dropped")
    )


def find_coverage_gaps(staging: DataFrame, min_days: int = 31) -> DataFrame:
    """Find gaps in each account's history that no export's date range covers, with the files before and after."""
    date_ranges = (
        drop_nulls(staging, "account", "transaction_date")
        .groupBy("account", "source_file")
        .agg(
            F.min("transaction_date").alias("first_date"),
            F.max("transaction_date").alias("last_date"),
        )
    )
    # The minimum of this struct has the latest end date, with ties broken by ascending file name.
    range_end = struct(
        (-unix_date("last_date")).alias("rank"), "source_file", "last_date"
    )
    range_starts = date_ranges.groupBy("account", "first_date").agg(
        F.min("source_file").alias("file_after"), F.min(range_end).alias("reach")
    )
    preceding_window = (
        Window.partitionBy("account")
        .orderBy("first_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_coverage = col("covered")
    return (
        range_starts.withColumn("covered", F.min("reach").over(preceding_window))
        .select(
            "account",
            date_add(prior_coverage["last_date"], 1).alias("gap_start"),
            date_sub("first_date", 1).alias("gap_end"),
            (datediff("first_date", prior_coverage["last_date"]) - 1).alias("gap_days"),
            prior_coverage["source_file"].alias("file_before"),
            "file_after",
        )
        .filter(col("gap_days") >= min_days)
    )
