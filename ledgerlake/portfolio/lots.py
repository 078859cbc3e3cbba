"""Match sales to purchases using FIFO lots, average cost and round trips.

All three process a position's trades in order. They are implemented as running aggregates so that a skewed position
with a large share of all trades is still distributed across many tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    datediff,
    greatest,
    least,
    lit,
    struct,
    when,
)

from ledgerlake.functions.bookings import (
    is_buy,
    sum_money,
    signed_quantity,
    filter_trades,
)
from ledgerlake.operators.ordered import (
    OrderedGroups,
    running_max,
    running_min,
    running_sum,
)
from ledgerlake.operators.recurrence import with_previous_value
from ledgerlake.portfolio.holdings import POSITION_KEYS

# Exports have no time of day. Sort buys first within each day so a day trade is not mistaken for a short sale.
_BUYS_FIRST_ORDER = ["transaction_date", "is_sell", "stg_transaction_id"]

# Inclusive upper bound of each holding period bucket, in days.
_HOLDING_PERIODS = {"same_day": 0, "week": 7, "month": 31, "year": 365}


def _position_changes(staging: DataFrame, *extra_columns: str) -> DataFrame:
    return (
        filter_trades(staging, *POSITION_KEYS, "transaction_date")
        .filter(col("quantity") != 0)
        .select(
            *POSITION_KEYS,
            "transaction_date",
            "stg_transaction_id",
            (~is_buy()).alias("is_sell"),
            signed_quantity().alias("change"),
            *extra_columns,
        )
    )


def match_fifo_lots(staging: DataFrame) -> DataFrame:
    """Match sells to buys in FIFO order and return the matched quantity for each pair.

    Each trade covers an interval of cumulative quantity bought or sold. With intervals sorted by start, the latest
    buy and latest sell at each start are the only pair that can overlap there, which avoids a many-to-many join.
    """
    is_sell = col("is_sell")
    quantity = F.abs("change")
    ordered_trades = OrderedGroups.of(
        _position_changes(staging, "price"),
        POSITION_KEYS,
        ["transaction_date", "stg_transaction_id"],
    )
    intervals = ordered_trades.accumulate(
        bought=running_sum(when(~is_sell, quantity)),
        sold=running_sum(when(is_sell, quantity)),
    ).with_columns(end=when(is_sell, col("sold")).otherwise(col("bought")))
    trade = struct("end", "stg_transaction_id", "transaction_date", "price")
    candidate_pairs = (
        intervals.with_columns(start=col("end") - quantity)
        .reordered(["start", "is_sell"])
        .accumulate(
            buy=running_max(when(~is_sell, trade)),
            sell=running_max(when(is_sell, trade)),
        )
        .rows
    )
    start = col("start")
    matched_quantity = least("buy.end", "sell.end") - start
    return candidate_pairs.filter(
        (col("buy.end") > start) & (col("sell.end") > start)
    ).select(
        col("buy.stg_transaction_id").alias("buy_id"),
        col("sell.stg_transaction_id").alias("sell_id"),
        *POSITION_KEYS,
        matched_quantity.alias("matched_quantity"),
        datediff("sell.transaction_date", "buy.transaction_date").alias("holding_days"),
        (matched_quantity * (col("sell.price") - col("buy.price")))
        .cast("decimal(24,4)")
        .alias("price_gain"),
    )


def sales_with_cost_basis(staging: DataFrame) -> DataFrame:
    """Return each sale with its moving average cost basis and the remaining units and cost. Oversold units cost zero.

    Holdings are floored at zero by offsetting the running sum by its largest deficit so far. Purchases with a null
    amount are valued at the current average cost; ``unvalued_buys`` counts those preceding the sale.
    """
    change = col("change")
    is_sell = col("is_sell")
    units_before = col("units_before")
    units_after = col("units_after")
    is_unvalued_buy = ~is_sell & col("amount").isNull()

    def fraction_of_holding(units: Column) -> Column:
        return when(units_before > 0, units / units_before).otherwise(0.0)

    recurrence_terms = (
        OrderedGroups.of(
            _position_changes(staging, "amount", "result"),
            POSITION_KEYS,
            _BUYS_FIRST_ORDER,
        )
        .accumulate(
            net=running_sum(change),
            unvalued_buys=running_sum(is_unvalued_buy.cast("int")),
        )
        .accumulate(deficit=running_min(col("net")).before())
        .with_columns(units_before=col("net") - change - least("deficit", lit(0)))
        .with_columns(units_after=greatest(units_before + change, lit(0)))
        .with_columns(
            kept=when(
                is_sell | is_unvalued_buy, fraction_of_holding(units_after)
            ).otherwise(1.0),
            paid=when(is_sell | is_unvalued_buy, 0.0).otherwise(
                F.abs("amount").cast("double")
            ),
        )
    )
    cost_before = col("cost_before")
    sales = with_previous_value(recurrence_terms, "kept", "paid", "cost_before").filter(
        is_sell
    )
    return sales.withColumns(
        {
            "covered_quantity": units_before - units_after,
            "cost_basis": cost_before * fraction_of_holding(units_before - units_after),
            "cost_after": cost_before * col("kept"),
        }
    )


def average_costs(staging: DataFrame) -> DataFrame:
    """Return each sale's recomputed cost basis alongside the broker-reported P&L."""
    metric_columns = ("covered_quantity", "cost_basis", "units_after", "cost_after")
    sales = sales_with_cost_basis(staging.dropna(subset="amount"))
    return sales.select(
        "stg_transaction_id", *metric_columns, col("result").alias("reported_result")
    )


def assign_round_trips(staging: DataFrame, *extra_columns: str) -> DataFrame:
    """Return trades with their running ``position`` and ``trip_no``. A round trip ends when the position is exactly 0."""
    return (
        OrderedGroups.of(
            _position_changes(staging, "amount", *extra_columns),
            POSITION_KEYS,
            _BUYS_FIRST_ORDER,
        )
        .accumulate(position=running_sum(col("change")))
        .accumulate(trip_no=running_sum((col("position") == col("change")).cast("int")))
        .rows
    )


def summarize_round_trips(numbered_trades: DataFrame) -> DataFrame:
    """Return one row per round trip with its duration and net cash flow. ``close_date`` is null for open trips."""
    open_date = F.min("transaction_date")
    close_date = F.max(when(col("position") == 0, col("transaction_date")))
    return numbered_trades.groupBy(*POSITION_KEYS, "trip_no").agg(
        open_date.alias("open_date"),
        close_date.alias("close_date"),
        datediff(close_date, open_date).alias("holding_days"),
        count("*").alias("trade_count"),
        F.max(F.abs("position")).alias("peak_quantity"),
        sum_money("amount").alias("net_amount"),
        close_date.eqNullSafe(open_date).alias("is_day_trade"),
    )


def outcomes_by_holding_period(trips: DataFrame) -> DataFrame:
    """Aggregate the performance of closed round trips by account and holding period bucket."""
    days = col("holding_days")
    period = coalesce(
        *(when(days <= max_days, name) for name, max_days in _HOLDING_PERIODS.items()),
        lit("longer"),
    )
    closed_trips = trips.filter(days.isNotNull())
    return closed_trips.groupBy("account", period.alias("holding_period")).agg(
        count("*").alias("trip_count"),
        avg((col("net_amount") > 0).cast("int")).alias("win_rate"),
        avg(days).alias("mean_days"),
        sum_money("net_amount").alias("net_amount"),
    )
