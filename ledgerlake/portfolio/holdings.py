"""Account balances and positions over time. Trades are pre-aggregated by day or month to bound window partition sizes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    date_sub,
    datediff,
    lag,
    last_day,
    lead,
    lit,
    struct,
    when,
)

from ledgerlake.functions.bookings import (
    drop_nulls,
    to_money,
    sum_money,
    signed_quantity,
    filter_trades,
)
from ledgerlake.functions.dates import explode_month_ends
from ledgerlake.functions.names import BEAR, BULL
from ledgerlake.operators.joins import null_safe_join
from ledgerlake.silver.dimensions import instruments_with_attributes

POSITION_KEYS = ["account", "isin"]


def _latest_trade() -> Column:
    """Return an aggregate expression that selects the latest trade by date, then transaction ID."""
    return F.max(
        struct("transaction_date", "stg_transaction_id", "price", "instrument_currency")
    )


def _market_value() -> Column:
    return (col("held_quantity") * col("last_price")).cast("decimal(30,4)")


def cash_balances(staging: DataFrame) -> DataFrame:
    """Return the end-of-day cash balance and its running minimum per account, currency and booking date."""
    amount = col("amount")
    daily_flows = (
        drop_nulls(staging, "account", "transaction_date", "amount")
        .groupBy("account", "transaction_currency", "transaction_date")
        .agg(
            sum_money(when(amount > 0, amount)).alias("inflow"),
            sum_money(when(amount < 0, amount)).alias("outflow"),
        )
    )
    date_window = Window.partitionBy("account", "transaction_currency").orderBy(
        "transaction_date"
    )
    return daily_flows.withColumn(
        "balance", to_money(F.sum(col("inflow") + col("outflow")).over(date_window))
    ).withColumns(
        {
            "lowest_balance": F.min("balance").over(date_window),
            "valid_to": date_sub(lead("transaction_date").over(date_window), 1),
        }
    )


def current_positions(staging: DataFrame) -> DataFrame:
    """Return open positions, valued at each instrument's latest trade price across all accounts."""
    positions = (
        filter_trades(staging, *POSITION_KEYS)
        .groupBy(*POSITION_KEYS)
        .agg(F.sum(signed_quantity()).alias("held_quantity"))
    )
    quotes = (
        filter_trades(staging, "isin", "transaction_date")
        .filter(col("price") > 0)
        .groupBy("isin")
        .agg(_latest_trade().alias("latest"))
        .select(
            "isin",
            col("latest.price").alias("last_price"),
            col("latest.transaction_date").alias("price_date"),
            col("latest.instrument_currency").alias("price_currency"),
        )
    )
    return null_safe_join(
        positions.filter(col("held_quantity") != 0), quotes, ["isin"]
    ).withColumn("market_value", _market_value())


def month_end_positions(staging: DataFrame) -> DataFrame:
    """Return the open positions at each month end, valued at the latest price as of that date."""
    trades = filter_trades(staging, "isin", "transaction_date").withColumn(
        "month_end", last_day("transaction_date")
    )
    final_month = lit(trades.agg(F.max("month_end").cast("string")).first()[0]).cast(
        "date"
    )

    def with_last_month(df: DataFrame, keys: list[str]) -> DataFrame:
        next_change_month = lead("month_end").over(
            Window.partitionBy(*keys).orderBy("month_end")
        )
        return df.withColumn(
            "last_month", coalesce(add_months(next_change_month, -1), final_month)
        )

    valid_months = explode_month_ends(col("month_end"), col("last_month")).alias(
        "month_end"
    )
    monthly_changes = (
        drop_nulls(trades, "account")
        .groupBy(*POSITION_KEYS, "month_end")
        .agg(F.sum(signed_quantity()).alias("change"))
    )
    positions = (
        with_last_month(monthly_changes, POSITION_KEYS)
        .withColumn(
            "held_quantity",
            F.sum("change").over(
                Window.partitionBy(*POSITION_KEYS).orderBy("month_end")
            ),
        )
        .filter(col("held_quantity") != 0)
        .select(*POSITION_KEYS, valid_months, "held_quantity")
    )
    closing_prices = (
        trades.filter(col("price") > 0)
        .groupBy("isin", "month_end")
        .agg(_latest_trade()["price"].alias("last_price"))
    )
    quotes = with_last_month(closing_prices, ["isin"]).select(
        "isin", valid_months, "last_price"
    )
    return null_safe_join(positions, quotes, ["isin", "month_end"]).withColumn(
        "market_value", _market_value()
    )


def opposing_position_periods(staging: DataFrame, dimension: DataFrame) -> DataFrame:
    """Return the periods in which an account held both bull and bear certificates on the same asset.

    Uses running counts of open bull and bear positions to avoid a self-join on holdings.
    """
    day = col("transaction_date")
    certificates = (
        instruments_with_attributes(dimension)
        .select("isin", "asset", "direction")
        .dropna()
    )
    daily_changes = (
        null_safe_join(
            filter_trades(staging, *POSITION_KEYS, "transaction_date"),
            certificates,
            ["isin"],
            "inner",
        )
        .groupBy(*POSITION_KEYS, "asset", "direction", day)
        .agg(F.sum(signed_quantity()).alias("change"))
    )
    held_quantity = F.sum("change").over(
        Window.partitionBy(*POSITION_KEYS).orderBy(day)
    )
    open_delta = col("opened")
    daily_open_deltas = (
        daily_changes.withColumn(
            "opened",
            (held_quantity > 0).cast("int")
            - (held_quantity - col("change") > 0).cast("int"),
        )
        .filter(open_delta != 0)
        .groupBy("account", "asset", day)
        .agg(
            *(
                F.sum(when(col("direction") == side, open_delta).otherwise(0)).alias(
                    side
                )
                for side in (BULL, BEAR)
            )
        )
    )
    date_window = Window.partitionBy("account", "asset").orderBy(day)
    is_opposed = col("is_opposed")
    end_date = coalesce(
        date_sub(lead(day).over(date_window), 1), staging.agg(F.max(day)).scalar()
    )
    return (
        daily_open_deltas.withColumn(
            "is_opposed",
            (F.sum(BULL).over(date_window) > 0) & (F.sum(BEAR).over(date_window) > 0),
        )
        .withColumn(
            "is_turn", is_opposed != lag(is_opposed, 1, False).over(date_window)
        )
        .filter("is_turn")
        .withColumn("end_date", end_date)
        .filter(is_opposed)
        .select(
            "account",
            "asset",
            day.alias("start_date"),
            "end_date",
            (datediff("end_date", day) + 1).alias("day_count"),
        )
    )
