"""Post-load checks: column profiles, constraints, reconciliation and volume."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    inline,
    least,
    length,
    lit,
    median,
    shiftright,
    struct,
    trim,
    try_divide,
    when,
)

from ledgerlake.functions.dates import explode_days
from ledgerlake.schema import MAX_LENGTHS, RAW_COLUMNS, STAGED_FIELDS
from ledgerlake.scratch import materialize
from ledgerlake.session import partitions_for_row_count
from ledgerlake.silver.staging import get_unstaged_rows, row_violations

_DAYS_PER_WEEK = 7
# A file's rows get sequential ids. Ids that differ only in this many low bits share a partition to aggregate locally.
_ID_BLOCK_BITS = 8


def profile_columns(bronze: DataFrame) -> DataFrame:
    """Profile each raw text column in one scan: null, blank, padded and distinct counts, maximum length and mode."""
    value, frequency = col("value"), col("copies")
    value_counts = (
        bronze.unpivot([], RAW_COLUMNS, "column_name", "value")
        .groupBy("column_name", "value")
        .agg(count("*").alias("copies"))
    )
    # Keeps a row for every column when bronze is empty.
    placeholder_rows = bronze.sparkSession.range(1, numPartitions=1).select(
        explode(lit(RAW_COLUMNS)), lit(None).cast("string"), lit(0)
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, frequency).otherwise(0))

    most_frequent = F.min(
        when(value.isNotNull(), struct((-frequency).alias("rarity"), value))
    )
    return (
        value_counts.union(placeholder_rows)
        .groupBy("column_name")
        .agg(
            F.sum(frequency).alias("row_count"),
            count_rows_where(value.isNull()).alias("null_count"),
            count_rows_where(trim(value) == "").alias("blank_count"),
            count_rows_where((trim(value) != "") & (trim(value) != value)).alias(
                "padded_count"
            ),
            count(value).alias("distinct_count"),
            F.max(length(value)).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            (-most_frequent["rarity"]).alias("top_count"),
        )
    )


def _check_uniqueness(candidates: DataFrame, key: str) -> DataFrame:
    key_counts = candidates.groupBy(key).agg(
        count("*").alias("rows"), F.min("bronze_raw_id").alias("first_raw_id")
    )
    is_duplicate = col(key).isNotNull() & (col("rows") > 1)
    return key_counts.agg(
        lit(f"{key}_unique").alias("check_name"),
        coalesce(F.sum("rows"), lit(0)).alias("rows_checked"),
        coalesce(F.sum(when(is_duplicate, col("rows"))), lit(0)).alias("violations"),
        F.min(when(is_duplicate, col("first_raw_id"))).alias("first_raw_id"),
    )


def constraint_report(staging: DataFrame, bronze: DataFrame) -> DataFrame:
    """Check staging's uniqueness, not-null and length constraints on the union of staged and pending bronze rows."""
    pending = get_unstaged_rows(bronze, staging).select(
        col("raw_id").alias("bronze_raw_id"),
        *(
            trim(field.raw).alias(field.staged)
            for field in STAGED_FIELDS
            if field.staged in MAX_LENGTHS
        ),
        "source_file",
        "loaded_at",
    )
    candidates = staging.select("stg_transaction_id", *pending.columns).unionByName(
        pending, allowMissingColumns=True
    )
    row_checks = [
        struct(
            lit(name).alias("check_name"),
            count("*").alias("rows_checked"),
            count_if(is_violation).alias("violations"),
            F.min(when(is_violation, col("bronze_raw_id"))).alias("first_raw_id"),
        )
        for name, is_violation in row_violations().items()
    ]
    checks = [
        candidates.agg(array(*row_checks).alias("outcomes")).select(inline("outcomes"))
    ]
    checks += [
        _check_uniqueness(candidates, key)
        for key in ("stg_transaction_id", "bronze_raw_id")
    ]
    return reduce(DataFrame.unionByName, checks).withColumn(
        "passed", col("violations") == 0
    )


def reconcile_row_counts(bronze: DataFrame, staging: DataFrame) -> DataFrame:
    """Count pending, staged and repeatedly staged bronze rows, and orphaned staging rows, per source file.

    The ids of both tables are sorted together in partitions of bounded size, so no task holds a table of all ids.
    """
    raw_id, is_raw = col("raw_id"), col("is_raw")
    ids = bronze.select(raw_id, "source_file", lit(True).alias("is_raw"))
    ids = ids.union(staging.select("bronze_raw_id", "source_file", lit(False)))
    blocks = ids.withColumn("block", shiftright(raw_id, _ID_BLOCK_BITS))
    blocks = blocks.repartition(
        partitions_for_row_count(ids.sparkSession, ids.count()), "block"
    )
    id_window = Window.partitionBy("block", raw_id)
    bronze_count, staging_count = (
        count(when(side, raw_id)).over(id_window) for side in (is_raw, ~is_raw)
    )
    times_staged = col("times")
    counts = (
        blocks.withColumns(
            {
                "times": when(is_raw, staging_count),
                "is_orphan": ~is_raw & (bronze_count == 0),
            }
        )
        .groupBy("source_file")
        .agg(
            count(times_staged).alias("bronze_rows"),
            count_if(times_staged > 0).alias("staged_rows"),
            count_if(times_staged == 0).alias("pending_rows"),
            count_if(times_staged > 1).alias("staged_twice"),
            count_if("is_orphan").alias("orphan_rows"),
        )
    )
    status = (
        when(col("bronze_rows") == 0, "archived")
        .when(col("staged_twice") > 0, "duplicated")
        .when(col("staged_rows") == 0, "pending")
        .when(col("pending_rows") > 0, "incomplete")
        .otherwise("complete")
    )
    return counts.withColumn("status", status)


def daily_ingest_metrics(staging: DataFrame) -> DataFrame:
    """Compute file and row counts, ingestion lag in days, and the prior week's mean volume for each calendar day.

    Lags are whole days, so the exact median's state per load date is bounded by the number of calendar days.
    """
    load_date = col("load_date")
    loads = staging.withColumn("load_date", col("loaded_at").cast("date")).groupBy(
        load_date
    )
    lag = datediff(load_date, "transaction_date")
    file_counts = loads.agg(count_distinct("source_file").alias("file_count"))
    row_stats = loads.agg(
        count("*").alias("row_count"),
        median(lag).alias("median_lag"),
        F.max(lag).alias("max_lag"),
    )
    daily_stats = materialize(file_counts.join(row_stats, "load_date"))
    prior_week_totals = (
        daily_stats.select(
            explode_days(load_date + 1, load_date + _DAYS_PER_WEEK).alias("load_date"),
            "row_count",
        )
        .groupBy(load_date)
        .agg(F.sum("row_count").alias("week_rows"))
    )
    date_range = daily_stats.agg(
        F.min(load_date).alias("first_date"), F.max(load_date).alias("last_date")
    )
    date_spine = date_range.select(
        "first_date",
        explode_days(col("first_date"), col("last_date")).alias("load_date"),
    )
    lookback_days = least(datediff(load_date, "first_date"), lit(_DAYS_PER_WEEK))
    return (
        date_spine.join(daily_stats, "load_date", "left")
        .join(prior_week_totals, "load_date", "left")
        .fillna(0, ["file_count", "row_count", "week_rows"])
        .select(
            *daily_stats.columns,
            try_divide("week_rows", lookback_days).alias("prior_week_mean"),
        )
    )
