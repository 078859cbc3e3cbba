"""Emit an event when an incoming trade opens, closes or reverses a position. Rows must arrive in load order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, signum, when

from ledgerlake.functions.bookings import signed_quantity, filter_trades
from ledgerlake.operators.joins import null_safe_join
from ledgerlake.operators.ordered import OrderedGroups, running_sum
from ledgerlake.portfolio.holdings import POSITION_KEYS
from ledgerlake.schema import Table
from ledgerlake.streaming.runner import (
    StreamJob,
    union_rows_and_totals,
    split_rows_and_totals,
)
from ledgerlake.warehouse.store import Transaction

_ARRIVAL_ORDER = ["loaded_at", "stg_transaction_id"]

POSITION_EVENTS = Table(
    "gold.position_changes",
    {
        "stg_transaction_id": "bigint",
        "account": "string",
        "isin": "string",
        "position_before": "bigint",
        "position_after": "bigint",
        "change_kind": "string",
    },
)


def _with_closing_positions(staging: DataFrame) -> DataFrame:
    deltas_df = filter_trades(staging, *POSITION_KEYS, "quantity").select(
        *POSITION_KEYS, *_ARRIVAL_ORDER, signed_quantity().alias("change")
    )
    return union_rows_and_totals(
        deltas_df, deltas_df.groupBy(*POSITION_KEYS).agg(F.sum("change").alias("units"))
    )


def _emit_position_changes(changes: Transaction, batch: DataFrame) -> None:
    """Append position events. The opening position is the closing position from state minus the batch's net change."""
    deltas_df, closing_df = split_rows_and_totals(batch)
    negated_deltas_df = deltas_df.select(
        *POSITION_KEYS, (-col("change")).alias("units")
    )
    opening_df = (
        closing_df.unionByName(negated_deltas_df)
        .groupBy(*POSITION_KEYS)
        .agg(F.sum("units").alias("opening"))
    )
    running_totals = OrderedGroups.of(
        deltas_df, POSITION_KEYS, _ARRIVAL_ORDER
    ).accumulate(so_far=running_sum(col("change")))
    before = col("position_before")
    after = col("position_after")
    events_df = (
        null_safe_join(
            running_totals.rows, opening_df.filter(col("opening") != 0), POSITION_KEYS
        )
        .withColumn("position_after", coalesce("opening", lit(0)) + col("so_far"))
        .withColumn("position_before", after - col("change"))
        .filter(signum(before) != signum(after))
        .withColumn(
            "change_kind",
            when(before == 0, "opened")
            .when(after == 0, "closed")
            .otherwise("reversed"),
        )
    )
    changes.append(POSITION_EVENTS, events_df)


POSITION_CHANGES_JOB = StreamJob(
    "position_changes", _with_closing_positions, _emit_position_changes
)
