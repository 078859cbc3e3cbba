"""Streaming monitors for late bookings and load runs. Rows must arrive in ``loaded_at`` order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    expr,
    floor,
    lit,
    stack,
    struct,
    when,
)

from ledgerlake.functions.bookings import drop_nulls
from ledgerlake.operators.joins import null_safe_join, upsert
from ledgerlake.operators.numbering import with_running_total
from ledgerlake.operators.ordered import OrderedGroups, running_max
from ledgerlake.schema import Table
from ledgerlake.scratch import materialize, materialize_with_metrics
from ledgerlake.streaming.runner import StreamJob
from ledgerlake.warehouse.revisions import MergeOnReadTable
from ledgerlake.warehouse.store import Transaction

LATE_AFTER_DAYS = 30
SESSION_GAP_MINUTES = 30

LATE_ALERTS = Table(
    "ops.late_bookings",
    {
        "stg_transaction_id": "bigint",
        "account": "string",
        "transaction_date": "date",
        "known_until": "date",
        "days_late": "int",
    },
)

LOAD_RUNS_TABLE = Table(
    "ops.load_runs",
    {
        "run_start": "timestamp_ntz",
        "run_end": "timestamp_ntz",
        "row_count": "bigint",
        "file_count": "bigint",
        "unnamed_rows": "bigint",
    },
)

# Per-account state: the latest load, its maximum transaction date, and the high-water mark before that load. Both dates
# are needed because the next batch may contain more rows from the same load.
ACCOUNT_PROGRESS = MergeOnReadTable(
    "state.account_progress",
    {
        "account": "string",
        "loaded_at": "timestamp_ntz",
        "latest": "date",
        "known_until": "date",
    },
    keys=("account",),
)

# Per-file state of the open run, which is the only run that a later batch can change.
_OPEN_RUN_STATE = Table(
    "state.open_load_run",
    {
        "source_file": "string",
        "first": "timestamp_ntz",
        "last": "timestamp_ntz",
        "rows": "bigint",
    },
)


def _select_dated_bookings(staging: DataFrame) -> DataFrame:
    return drop_nulls(staging, "account", "transaction_date").select(
        "stg_transaction_id", "account", "transaction_date", "loaded_at"
    )


def _emit_late_booking_alerts(changes: Transaction, bookings: DataFrame) -> None:
    # Represent the high-water mark before the stored load as a load with a null timestamp, so that it sorts first.
    state_df = ACCOUNT_PROGRESS.current(changes, of=bookings).select(
        "account",
        stack(lit(2), "loaded_at", "latest", lit(None), "known_until").alias(
            "loaded_at", "transaction_date"
        ),
    )
    loads_df = (
        bookings.select(*state_df.columns)
        .union(state_df)
        .groupBy("account", "loaded_at")
        .agg(F.max("transaction_date").alias("latest"))
    )
    ordered_loads = OrderedGroups.of(loads_df, ["account"], ["loaded_at"])
    loads_df = materialize(
        ordered_loads.accumulate(known_until=running_max(col("latest")).before()).rows
    )
    days_late = datediff("known_until", "transaction_date")
    late_df = null_safe_join(bookings, loads_df, ["account", "loaded_at"]).filter(
        days_late > LATE_AFTER_DAYS
    )
    changes.append(LATE_ALERTS, late_df.withColumn("days_late", days_late))
    latest_load_df = loads_df.groupBy("account").agg(
        F.max(struct("loaded_at", "latest", "known_until")).alias("load")
    )
    ACCOUNT_PROGRESS.revise(changes, latest_load_df.select("account", "load.*"))


def _get_time_bucket(timestamp_col: str) -> Column:
    """Return the timestamp's bucket index. Buckets are as wide as the session gap, so none can contain two runs."""
    minutes = (
        (col(timestamp_col) - lit("1970-01-01").cast("timestamp_ntz"))
        .cast("interval minute")
        .cast("bigint")
    )
    return floor(minutes / SESSION_GAP_MINUTES)


def _merge_intervals(intervals_df: DataFrame, *keys: str) -> DataFrame:
    return intervals_df.groupBy(*keys).agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.sum("rows").alias("rows"),
    )


def _assign_run_numbers(intervals_df: DataFrame) -> DataFrame:
    """Assign a ``run_no`` to each time bucket, starting a new run when inactivity exceeds the session gap."""
    buckets_df = _merge_intervals(intervals_df, "slot")
    previous_df = buckets_df.select(
        (col("slot") + 1).alias("slot"), col("last").alias("previous_end")
    )
    is_same_run = col("first") <= col("previous_end") + expr(
        f"INTERVAL {SESSION_GAP_MINUTES} MINUTES"
    )
    start_flags_df = buckets_df.join(previous_df, "slot", "left").select(
        "slot", when(is_same_run, 0).otherwise(1).alias("starts")
    )
    return with_running_total(start_flags_df, ["slot"], "starts", "run_no")


def _sessionize(changes: Transaction, rows: DataFrame) -> None:
    """Group rows into load runs, pre-aggregating by time bucket because runs are global and have no partition key."""
    new_intervals_df = rows.groupBy(
        "source_file", _get_time_bucket("loaded_at").alias("slot")
    ).agg(
        F.min("loaded_at").alias("first"),
        F.max("loaded_at").alias("last"),
        count("*").alias("rows"),
    )
    # The open run is one contiguous interval, so all of it can be assigned to its last bucket.
    open_run_df = changes.read(_OPEN_RUN_STATE)
    open_run_df = open_run_df.withColumn(
        "slot", open_run_df.agg(F.max(_get_time_bucket("last"))).scalar()
    )
    intervals_df = materialize(new_intervals_df.unionByName(open_run_df))
    numbered_df = null_safe_join(
        intervals_df, _assign_run_numbers(intervals_df), ["slot"]
    )
    files_df, metrics = materialize_with_metrics(
        _merge_intervals(numbered_df, "run_no", "source_file"), last_run=F.max("run_no")
    )
    runs_df = files_df.groupBy("run_no").agg(
        F.min("first").alias("run_start"),
        F.max("last").alias("run_end"),
        F.sum("rows").alias("row_count"),
        count("source_file").alias("file_count"),
        F.sum(when(col("source_file").isNull(), col("rows")).otherwise(0)).alias(
            "unnamed_rows"
        ),
    )
    changes.replace(
        LOAD_RUNS_TABLE,
        upsert(changes.read(LOAD_RUNS_TABLE), runs_df.drop("run_no"), ["run_start"]),
    )
    changes.replace(
        _OPEN_RUN_STATE, files_df.filter(col("run_no") == metrics["last_run"])
    )


# Emits an alert for each booking dated more than 30 days before its account's high-water mark from earlier loads.
LATE_BOOKINGS_JOB = StreamJob(
    "late_bookings", _select_dated_bookings, _emit_late_booking_alerts
)

# Sessionizes incoming bronze rows into runs with a 30-minute inactivity gap. The output includes the open run.
LOAD_RUNS_JOB = StreamJob(
    "load_runs",
    lambda bronze_df: bronze_df.select("source_file", "loaded_at"),
    _sessionize,
)
