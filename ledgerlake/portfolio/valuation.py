"""Daily account valuation in SEK at market closing prices.

Histories are incomplete, so anything the bookings cannot explain is treated as an external flow rather than a return:
cash shortfalls, oversold units, and trades that cannot be valued.

Holdings are never expanded to one row per day. Their value changes only when units or a price change, so those deltas
are grouped by account, with prices stored as arrays, and then accumulated over the calendar.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    element_at,
    explode,
    get,
    greatest,
    lag,
    lead,
    least,
    lit,
    nullifzero,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    year,
    zeroifnull,
)

from ledgerlake.functions.bookings import (
    MONEY_TYPE,
    drop_nulls,
    is_buy,
    is_trade,
    signed_quantity,
)
from ledgerlake.functions.dates import count_dates_on_or_before
from ledgerlake.operators.joins import null_safe_join
from ledgerlake.operators.ordered import OrderedGroups, find_hot_groups, running_sum
from ledgerlake.portfolio.account_days import (
    TICKS_PER_SEK,
    VALUE_TYPE,
    build_account_days,
)
from ledgerlake.portfolio.holdings import POSITION_KEYS
from ledgerlake.portfolio.prices import lookup_yearly_quotes, with_home_rate
from ledgerlake.schema import BUY, CHARGE, DEPOSIT, DIVIDEND, INTEREST, SELL, TAX
from ledgerlake.scratch import materialize
from ledgerlake.session import partitions_for_row_count

# Exports have no time of day, so same-day bookings are processed in this order, followed by all other types.
_INTRADAY_ORDER = (DEPOSIT, BUY, SELL)


def window_by_day(*keys: str) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy("day")


def with_zero_floor(
    daily_totals: DataFrame, window: WindowSpec, intraday_min_col: str = "net"
) -> DataFrame:
    """Add ``level``, the running total ``net`` floored at 0, and ``top_up``, the daily adjustment this requires.

    ``intraday_min_col`` names the column holding the running total's minimum within the day.
    """
    deficit = col("deficit")
    return daily_totals.withColumn(
        "deficit", greatest(-F.min(intraday_min_col).over(window), lit(0))
    ).withColumns(
        {
            "level": col("net") + deficit,
            "top_up": deficit - lag(deficit, 1, 0).over(window),
        }
    )


def _ticks_to_sek(ticks: Column) -> Column:
    return (ticks.cast("decimal(18,0)") / TICKS_PER_SEK).cast("decimal(14,4)")


def _yearly_price_arrays(prices: DataFrame, partitions: int) -> DataFrame:
    """Collect ``quote_days`` and ``ticks`` (the prior close, then one price per quote day) for each ISIN and year.

    Each day uses its latest positive price revision. ``closing`` is the last price of the year.
    """
    quotes = (
        drop_nulls(prices, "isin", "price_date")
        .filter(col("close_sek") > 0)
        .repartition(partitions, "isin")
    )
    quote = struct(
        "price_date",
        "price_id",
        (col("close_sek") * TICKS_PER_SEK).cast("bigint").alias("ticks"),
    )
    prior_close = lag("closing", 1, 0).over(Window.partitionBy("isin").orderBy("year"))

    def is_last_of_day(quote: Column, index: Column) -> Column:
        return ~quote["price_date"].eqNullSafe(get("quotes", index + 1)["price_date"])

    return (
        quotes.groupBy("isin", year("price_date").alias("year"))
        .agg(sort_array(collect_list(quote)).alias("quotes"))
        .withColumn("closes", F.filter("quotes", is_last_of_day))
        .select(
            "isin", "year", col("closes.price_date").alias("quote_days"), "closes.ticks"
        )
        .withColumn("closing", element_at("ticks", -1))
        .withColumn("ticks", concat(array(prior_close), "ticks"))
    )


def _booking_prices(
    staging: DataFrame, yearly_prices: DataFrame, partitions: int
) -> DataFrame:
    """Return each ISIN's as-of ``price`` on each booking ``day``, or 0 before its first quote."""
    day = col("day")
    days = (
        staging.select("isin", col("transaction_date").alias("day"))
        .dropna()
        .withColumn("year", year(day))
    )
    days = materialize(days.repartition(partitions, "isin", day).distinct())
    ticks = coalesce(
        get("ticks", count_dates_on_or_before("quote_days", day)), "opening", lit(0)
    )
    joined = days.repartition(partitions, "isin", "year").join(
        lookup_yearly_quotes(days, yearly_prices, partitions), ["isin", "year"]
    )
    return joined.select("isin", day, _ticks_to_sek(ticks).alias("price"))


def _value_bookings(
    staging: DataFrame, rates: DataFrame, prices: DataFrame
) -> DataFrame:
    """Compute each booking's ``cash`` flow, ``change`` in units, unit ``price`` and external ``transfer``, if any."""
    converted = with_home_rate(
        drop_nulls(staging, "account", "transaction_date"),
        rates,
        "transaction_currency",
    )
    txn_type = col("transaction_type")
    amount = zeroifnull((col("amount") * col("sek_rate")).cast("decimal(18,2)"))
    bookings = converted.select(
        *POSITION_KEYS,
        col("transaction_date").alias("day"),
        coalesce(
            nullifzero(array_position(lit([*_INTRADAY_ORDER]), txn_type)), lit(9)
        ).alias("turn"),
        "stg_transaction_id",
        txn_type,
        when(is_buy(), -F.abs(amount))
        .when(is_trade(), F.abs(amount))
        .otherwise(amount)
        .alias("cash"),
        when(is_trade(), signed_quantity()).alias("change"),
    )
    priced = null_safe_join(bookings, prices, ["isin", "day"]).withColumn(
        "price", zeroifnull("price")
    )
    cash = col("cash")
    market_value = col("change") * col("price")
    is_unvalued = (is_trade() & ((cash == 0) | (market_value == 0))).eqNullSafe(True)
    is_internal_flow = txn_type.isin(
        BUY, SELL, DIVIDEND, INTEREST, TAX, CHARGE
    ).eqNullSafe(True)
    transfer = (
        when(is_unvalued, cash + market_value)
        .when(~is_internal_flow, cash)
        .cast(VALUE_TYPE)
    )
    return priced.withColumns({"is_unvalued": is_unvalued, "transfer": transfer}).drop(
        "transaction_type"
    )


def _cash_changes(bookings: DataFrame) -> DataFrame:
    """Aggregate the ``cash_value`` delta, external flows and unvalued trade count per account and booking day."""
    sort_keys = ["day", "turn", "stg_transaction_id"]
    transfer = col("transfer")
    ordered = OrderedGroups.of(
        bookings.drop("isin", "change", "price"), ["account"], sort_keys
    )
    daily_totals = (
        ordered.accumulate(net=running_sum(col("cash")))
        .rows.groupBy("account", "day")
        .agg(
            F.sum("cash").cast(MONEY_TYPE).alias("cash"),
            F.min("net").cast(MONEY_TYPE).alias("lowest"),
            F.sum(greatest(transfer, lit(0))).alias("moved_in"),
            F.sum(greatest(-transfer, lit(0))).alias("moved_out"),
            count_if("is_unvalued").alias("unvalued_trades"),
        )
    )
    daily_totals = daily_totals.withColumn(
        "net", F.sum("cash").over(window_by_day("account"))
    )
    return with_zero_floor(daily_totals, window_by_day("account"), "lowest").select(
        "account",
        "day",
        (col("cash") + col("top_up")).alias("cash_value"),
        (col("moved_in") + col("top_up")).alias("moved_in"),
        "moved_out",
        "unvalued_trades",
    )


def _position_intervals(bookings: DataFrame, partitions: int) -> DataFrame:
    """Return the units held (``level``) from each trade ``day`` ``until`` the next; ``before`` is the prior level."""
    window = window_by_day(*POSITION_KEYS)
    trades = drop_nulls(bookings, "isin", "change").repartition(
        partitions, *POSITION_KEYS
    )
    trades = trades.groupBy(*POSITION_KEYS, "day", "price").agg(
        F.sum("change").alias("net")
    )
    positions = with_zero_floor(
        trades.withColumn("net", F.sum("net").over(window)), window
    )
    return positions.withColumns(
        {"before": lag("level", 1, 0).over(window), "until": lead("day").over(window)}
    )


def _holding_quote_ranges(
    positions: DataFrame, yearly_prices: DataFrame, last_year: int, partitions: int
) -> DataFrame:
    """Slice the quote arrays to each holding interval. Joining by year limits each array to one year of quotes."""
    day = col("day")
    until = col("until")
    join_keys = ["isin", "year"]
    years_held = sequence(
        year(day), greatest(least(year(until), lit(last_year)), year(day))
    )
    holdings = positions.filter(col("level") > 0).withColumn(
        "year", explode(years_held)
    )
    joined = holdings.repartition(partitions, *join_keys).join(
        yearly_prices.repartition(partitions, *join_keys).hint("merge"), join_keys
    )
    end = when(until.isNull(), size("quote_days")).otherwise(
        count_dates_on_or_before("quote_days", until)
    )
    start = col("past") + 1
    length = col("through") - col("past")
    return joined.withColumns(
        {"past": count_dates_on_or_before("quote_days", day), "through": end}
    ).select(
        "account",
        day,
        col("level").alias("units"),
        F.slice("quote_days", start, length).alias("quote_days"),
        F.slice("ticks", start, length + 1).alias("ticks"),
    )


def _holding_changes(
    positions: DataFrame, yearly_prices: DataFrame, last_year: int, partitions: int
) -> DataFrame:
    """Compute ``holdings_value`` deltas from trades and price changes, and the value of the units ``moved_in``.

    Skewed accounts, with too many holdings for one task, are pre-aggregated by day to spread the work across tasks.
    """
    level, price = col("level"), col("price")
    trade_changes = positions.select(
        "account",
        "day",
        ((level - col("before")) * price).alias("holdings_value"),
        (col("top_up") * price).alias("moved_in"),
    )
    quote_ranges = _holding_quote_ranges(
        positions, yearly_prices, last_year, partitions
    )
    changes = trade_changes.unionByName(quote_ranges, allowMissingColumns=True)
    is_hot, segment_count = find_hot_groups(positions, ["account"])
    if not segment_count:
        return changes

    quotes = quote_ranges.filter(is_hot).select(
        "account", "units", "ticks", posexplode("quote_days").alias("place", "day")
    )
    price_delta = _ticks_to_sek(get("ticks", col("place") + 1) - get("ticks", "place"))
    gains = quotes.select(
        "account", "day", (col("units") * price_delta).alias("holdings_value")
    )
    hot_changes = (
        trade_changes.filter(is_hot)
        .unionByName(gains, allowMissingColumns=True)
        .groupBy("account", "day")
    )
    hot_totals = hot_changes.agg(
        *(F.sum(name).alias(name) for name in ("holdings_value", "moved_in"))
    )
    return changes.filter(~is_hot).unionByName(hot_totals, allowMissingColumns=True)


def daily_values(staging: DataFrame, rates: DataFrame, prices: DataFrame) -> DataFrame:
    """Return each account's cash, holdings and external flows per booking or market day since its first booking."""
    market_days, price_count = prices.agg(collect_set("price_date"), count("*")).first()
    last_year = max((day.year for day in market_days), default=0)
    partitions = partitions_for_row_count(staging.sparkSession, staging.count())
    yearly_prices = materialize(
        _yearly_price_arrays(
            prices, partitions_for_row_count(prices.sparkSession, price_count)
        )
    )
    bookings = materialize(
        _value_bookings(
            staging, rates, _booking_prices(staging, yearly_prices, partitions)
        )
    )
    positions = materialize(_position_intervals(bookings, partitions))
    holding_changes = _holding_changes(positions, yearly_prices, last_year, partitions)
    changes = _cash_changes(bookings).unionByName(
        holding_changes, allowMissingColumns=True
    )
    return build_account_days(changes, market_days, partitions)
