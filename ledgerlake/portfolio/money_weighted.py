"""The money-weighted rate of return of closed positions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    col,
    collect_list,
    datediff,
    exp,
    greatest,
    least,
    lit,
    log,
    sort_array,
    struct,
    unix_date,
    when,
)

from ledgerlake.functions.bookings import (
    drop_nulls,
    is_trade,
    sum_money,
    safe_divide,
    signed_quantity,
)
from ledgerlake.portfolio.holdings import POSITION_KEYS
from ledgerlake.schema import DIVIDEND

# Enough iterations for the log growth rate to converge to double precision from any initial bracket.
_BISECTION_ITERATIONS = 60


def _solve_log_growth_rate(
    cash_flows: Column, last_outflow_day: Column, bounds: tuple[Column, Column]
) -> Column:
    """Use bisection to find the daily log growth rate within ``bounds`` at which net present value (NPV) is zero.

    Discounting to the last outflow date makes NPV decrease as the rate rises, and ensures that the inflow and outflow
    terms cannot both overflow.
    """

    def net_present_value(log_rate: Column) -> Column:
        return aggregate(
            cash_flows,
            lit(0.0),
            lambda acc, flow: acc
            + flow["amount"] * exp(log_rate * (last_outflow_day - flow["day"])),
        )

    def bisect(bracket: Column, _: Column) -> Column:
        low, high = bracket[0], bracket[1]
        midpoint = (low + high) / 2
        return (
            when(low == high, bracket)
            .when(net_present_value(midpoint) > 0, array(midpoint, high))
            .otherwise(array(low, midpoint))
        )

    initial_bracket = array(least(*bounds), greatest(*bounds))
    return aggregate(
        array_repeat(lit(0), _BISECTION_ITERATIONS),
        initial_bracket,
        bisect,
        lambda bracket: (bracket[0] + bracket[1]) / 2,
    )


def money_weighted_returns(staging: DataFrame) -> DataFrame:
    """Return the daily growth factor, including dividends, of closed positions whose outflows all precede their inflows.

    This ordering guarantees a unique solution. Cash flows are pre-aggregated by day to bound each position's array size.
    """
    day = col("transaction_date")
    amount = col("amount")
    daily_flows = (
        drop_nulls(staging, *POSITION_KEYS, "transaction_date", "amount")
        .filter(is_trade() | (col("transaction_type") == DIVIDEND))
        .groupBy(*POSITION_KEYS, day)
        .agg(
            F.sum(amount).alias("amount"),
            F.sum(when(is_trade(), signed_quantity()).otherwise(0)).alias("change"),
        )
    )
    cash_flow = struct(
        unix_date(day).alias("day"), amount.cast("double").alias("amount")
    )
    positions = (
        daily_flows.groupBy(*POSITION_KEYS)
        .agg(
            F.sum("change").alias("held"),
            F.min(when(amount < 0, day)).alias("first_date"),
            F.max(when(amount < 0, day)).alias("last_outlay"),
            F.min(when(amount > 0, day)).alias("first_receipt"),
            F.max(when(amount > 0, day)).alias("last_date"),
            sum_money(when(amount < 0, -amount)).alias("invested"),
            sum_money(when(amount > 0, amount)).alias("returned"),
            sort_array(collect_list(when(amount != 0, cash_flow))).alias("flows"),
        )
        .filter((col("held") == 0) & (col("last_outlay") < col("first_receipt")))
    )
    # Bracket the rate with the longest (first to last flow) and shortest (last outflow to first inflow) investment periods.
    log_return = log(safe_divide(col("returned"), col("invested")))
    bounds = (
        log_return / datediff("last_date", "first_date"),
        log_return / datediff("first_receipt", "last_outlay"),
    )
    growth = exp(_solve_log_growth_rate(col("flows"), unix_date("last_outlay"), bounds))
    return positions.select(
        *POSITION_KEYS,
        "first_date",
        "last_date",
        "invested",
        "returned",
        growth.alias("daily_growth")
    )
