"""Account performance metrics based on the realised P&L (``result``) that the broker reports for each sale."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    lead,
    least,
    lit,
    max_by,
    row_number,
    stddev_samp,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from ledgerlake.functions.bookings import to_money, safe_divide, filter_trades
from ledgerlake.operators.ordered import OrderedGroups, running_sum

_ACCOUNT_CURRENCY_KEYS = ["account", "transaction_currency"]


def _daily_results(staging: DataFrame) -> DataFrame:
    """Sum P&L by account, currency and day, which bounds the size of downstream window partitions."""
    closed_trades = filter_trades(staging, "account", "transaction_date", "result")
    return closed_trades.groupBy(*_ACCOUNT_CURRENCY_KEYS, "transaction_date").agg(
        F.sum("result").alias("result")
    )


def drawdowns(staging: DataFrame) -> DataFrame:
    """Return the maximum drawdown of cumulative P&L with its peak, trough and recovery dates."""
    day = col("transaction_date")
    drawdown = col("fall")
    asc_window, desc_window = (
        Window.partitionBy(*_ACCOUNT_CURRENCY_KEYS).orderBy(order)
        for order in (day.asc(), day.desc())
    )
    peak_day = when(drawdown == 0, day)
    daily_drawdowns = (
        _daily_results(staging)
        .withColumn("level", F.sum("result").over(asc_window))
        .withColumn(
            "fall", greatest(F.max("level").over(asc_window), lit(0)) - col("level")
        )
        .withColumn("peak_date", F.max(peak_day).over(asc_window))
        .withColumn("recovery_date", F.min(peak_day).over(desc_window))
    )
    max_drawdown = F.min(
        when(
            drawdown > 0,
            struct(-drawdown, day.alias("trough_date"), "peak_date", "recovery_date"),
        )
    )
    return daily_drawdowns.groupBy(*_ACCOUNT_CURRENCY_KEYS).agg(
        to_money(F.max(drawdown)).alias("max_drawdown"),
        *(
            max_drawdown[column].alias(column)
            for column in ("peak_date", "trough_date", "recovery_date")
        ),
        to_money(F.sum("result")).alias("final_result"),
    )


def result_risk(staging: DataFrame, num_quantiles: int = 20) -> DataFrame:
    """Return the mean, standard deviation, median and tail risk of daily P&L.

    The tail is the worst ``1 / num_quantiles`` of days, rounded up. Its cutoff (value at risk) and mean (expected
    shortfall) are reported as signed P&L.
    """
    result = col("result")
    rank = col("place")
    day_count = col("days")
    window = Window.partitionBy(*_ACCOUNT_CURRENCY_KEYS)
    ranked = _daily_results(staging).withColumns(
        {
            "place": row_number().over(window.orderBy(result)),
            "days": count("*").over(window),
        }
    )
    median_values = when((rank * 2).between(day_count, day_count + 2), result)
    tail_values = when((rank - 1) * num_quantiles < day_count, result)
    return ranked.groupBy(*_ACCOUNT_CURRENCY_KEYS).agg(
        count("*").alias("day_count"),
        safe_divide(F.sum(result), count("*")).alias("mean_result"),
        stddev_samp(result).alias("result_stddev"),
        avg(median_values).cast("decimal(21,3)").alias("median_result"),
        F.max(tail_values).alias("tail_result"),
        safe_divide(F.sum(tail_values), count(tail_values)).alias("tail_mean"),
    )


def trailing_performance(staging: DataFrame, window_days: int = 30) -> DataFrame:
    """Return the rolling trade count, distinct instrument count, P&L, fees and win rate for each trading day.

    The distinct count sums +1/-1 events instead of collecting sets: an instrument enters the window when traded and
    expires ``window_days`` later, unless it is traded again first.
    """
    day = col("transaction_date")
    result = col("result")
    aggregations = {
        "trades": count("*"),
        "closed": count(result),
        "wins": count_if(result > 0),
        "result": F.sum(result),
        "fee": F.sum("fee"),
    }
    next_trade_date = lead(day).over(
        Window.partitionBy(*_ACCOUNT_CURRENCY_KEYS, "isin").orderBy(day)
    )
    instrument_totals = (
        filter_trades(staging, "account", "transaction_date")
        .groupBy(*_ACCOUNT_CURRENCY_KEYS, "isin", day)
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
        .withColumn("leaves", least(day + window_days, next_trade_date))
    )
    is_entry = col("step") == 1
    daily_totals = (
        instrument_totals.withColumn("step", explode(lit([1, -1])))
        .groupBy(
            *_ACCOUNT_CURRENCY_KEYS,
            when(is_entry, day).otherwise(col("leaves")).alias("transaction_date"),
        )
        .agg(
            F.sum(when(col("isin").isNotNull(), col("step")).otherwise(0)).alias(
                "entered"
            ),
            *(F.sum(when(is_entry, col(name))).alias(name) for name in aggregations),
        )
        .withColumn("day_no", unix_date(day))
    )
    date_window = Window.partitionBy(*_ACCOUNT_CURRENCY_KEYS).orderBy("day_no")

    def rolling_sum(column: str) -> Column:
        return F.sum(column).over(date_window.rangeBetween(1 - window_days, 0))

    return (
        daily_totals.select(
            *_ACCOUNT_CURRENCY_KEYS,
            day,
            rolling_sum("trades").alias("trade_count"),
            F.sum("entered").over(date_window).alias("instrument_count"),
            to_money(rolling_sum("result")).alias("result_total"),
            to_money(rolling_sum("fee")).alias("fee_total"),
            safe_divide(rolling_sum("wins"), rolling_sum("closed")).alias("win_rate"),
            "trades",
        )
        .filter(col("trades").isNotNull())
        .drop("trades")
    )


def streaks(staging: DataFrame) -> DataFrame:
    """Return each account's longest winning streak, longest losing streak and current streak.

    Uses gaps and islands: the count of earlier trades with a different outcome is constant within a streak, so it
    serves as the group key.
    """
    result = col("result")
    outcome = col("outcome")
    closed_trades = filter_trades(
        staging, "account", "transaction_date", "result"
    ).select(
        "account",
        "transaction_date",
        "stg_transaction_id",
        when(result > 0, "win")
        .when(result < 0, "loss")
        .otherwise("flat")
        .alias("outcome"),
    )
    outcomes = ("win", "loss", "flat")
    running_counts = OrderedGroups.of(
        closed_trades, ["account"], ["transaction_date", "stg_transaction_id"]
    ).accumulate(
        trade_no=running_sum(lit(1)),
        **{name: running_sum((outcome == name).cast("int")) for name in outcomes},
    )
    same_outcome_count = coalesce(
        *(when(outcome == name, col(name)) for name in outcomes)
    )
    streak_stats = running_counts.rows.groupBy(
        "account", outcome, col("trade_no") - same_outcome_count
    ).agg(
        count("*").alias("length"),
        F.min("transaction_date").alias("start"),
        F.max("trade_no").alias("last_trade_no"),
    )

    def aggregate_longest_streak(name: str) -> list[Column]:
        longest = F.min(
            when(outcome == name, struct(-col("length"), "start", "length"))
        )
        return [
            zeroifnull(longest["length"]).alias(f"longest_{name}"),
            longest["start"].alias(f"longest_{name}_start"),
        ]

    return streak_stats.groupBy("account").agg(
        count("*").alias("streak_count"),
        *aggregate_longest_streak("win"),
        *aggregate_longest_streak("loss"),
        max_by(outcome, "last_trade_no").alias("current_outcome"),
        max_by("length", "last_trade_no").alias("current_length"),
    )
