"""Account-level time-weighted returns in SEK, including realised and unrealised gains.

Each account is valued (cash plus holdings at the latest trade prices) just before and after every day with an external
cash flow, and the sub-period returns are chain-linked. Inflows apply at the start of the day and outflows at the end.
Histories are incomplete, so unexplained changes are treated as external flows rather than returns: cash shortfalls,
oversold units, and the net effect of trades with unreliable data. Returns are net of commissions and gross of tax and
account charges, which apply to the holder regardless of the investments and are treated as withdrawals.

Bookings are pre-aggregated by day to bound window partition and array sizes. Most daily groups have only one or two
rows, so aggregation runs after the shuffle, with a partition count that scales with the number of bookings.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_sub,
    datediff,
    element_at,
    explode,
    explode_outer,
    get,
    greatest,
    lag,
    last,
    lead,
    least,
    lit,
    max_by,
    nullifzero,
    posexplode,
    product,
    row_number,
    sequence,
    sort_array,
    struct,
    try_divide,
    when,
    year,
    zeroifnull,
)

from ledgerlake.functions.bookings import (
    drop_nulls,
    is_buy,
    is_trade,
    to_money,
    signed_quantity,
    abs_quantity,
)
from ledgerlake.functions.dates import count_dates_on_or_before
from ledgerlake.operators.joins import null_safe_join, join_as_of
from ledgerlake.portfolio.holdings import POSITION_KEYS
from ledgerlake.portfolio.prices import lookup_yearly_quotes, with_home_rate
from ledgerlake.portfolio.valuation import window_by_day, with_zero_floor
from ledgerlake.schema import DEPOSIT, DIVIDEND, HOME_CURRENCY, INTEREST, WITHDRAWAL
from ledgerlake.scratch import materialize, materialize_with_metrics
from ledgerlake.session import partitions_for_row_count

# Trades whose price and per-unit amount differ by more than this factor are export errors and are not used for pricing.
_MISMATCH_TOLERANCE = 2.0
_DAYS_PER_YEAR = 365.25


def _with_sek(
    bookings: DataFrame, rates: DataFrame, column: str, currency_col: str
) -> DataFrame:
    value_sek = (col(column) * col("sek_rate")).cast("double")
    return (
        with_home_rate(bookings, rates, currency_col)
        .withColumn(f"{column}_sek", value_sek)
        .drop("sek_rate", "rate_date")
    )


def _bookings_in_sek(staging: DataFrame, rates: DataFrame) -> DataFrame:
    """Return each booking's ``cash`` and ``unit_value`` in SEK, its quantity ``change`` and its ``is_external`` flag."""
    bookings = staging.fillna({"transaction_currency": HOME_CURRENCY})
    bookings = _with_sek(bookings, rates, "amount", "transaction_currency")
    bookings = _with_sek(bookings, rates, "price", "instrument_currency")
    transaction_type = col("transaction_type")
    amount_sek = col("amount_sek")
    quoted_price = when(col("price_sek") > 0, col("price_sek"))
    implied_price = try_divide(F.abs(amount_sek), abs_quantity())
    is_within_tolerance = try_divide(implied_price, quoted_price).between(
        1 / _MISMATCH_TOLERANCE, _MISMATCH_TOLERANCE
    )
    is_valid_trade = (
        is_trade()
        & col("isin").isNotNull()
        & (implied_price > 0)
        & (quoted_price.isNull() | is_within_tolerance)
    )
    is_internal = is_valid_trade | transaction_type.isin(DIVIDEND, INTEREST)
    cash = (
        when(is_buy() | (transaction_type == WITHDRAWAL), -F.abs(amount_sek))
        .when(is_trade() | (transaction_type == DEPOSIT), F.abs(amount_sek))
        .otherwise(amount_sek)
    )
    return bookings.select(
        *POSITION_KEYS,
        col("transaction_date").alias("day"),
        to_money(cash).alias("cash"),
        when(is_trade() & col("isin").isNotNull(), nullifzero(signed_quantity())).alias(
            "change"
        ),
        when(is_valid_trade, coalesce(quoted_price, implied_price)).alias("unit_value"),
        (~is_internal.eqNullSafe(True)).alias("is_external"),
        when(is_trade(), ~is_valid_trade.eqNullSafe(True))
        .otherwise(amount_sek.isNull())
        .alias("is_unvalued"),
    )


def _with_transfers(bookings: DataFrame, quotes: DataFrame) -> DataFrame:
    """Add each booking's external flow as ``transfer``. Unpriced trades fall back to the as-of market quote."""
    is_unpriced = col("change").isNotNull() & col("unit_value").isNull()
    repriced = join_as_of(
        bookings.filter(is_unpriced), quotes, ["isin"], "day", "quote_day"
    )
    repriced = repriced.withColumn("unit_value", zeroifnull("quote")).select(
        *bookings.columns
    )
    net_effect = col("cash") + zeroifnull(col("change") * col("unit_value"))
    priced = drop_nulls(bookings.filter(~is_unpriced).union(repriced), "account")
    return priced.withColumn(
        "transfer", when(col("is_external"), net_effect).otherwise(0.0)
    )


def _holding_intervals(
    bookings: DataFrame, last_day: Column, num_partitions: int
) -> DataFrame:
    """Return each position's quantity (``level``) as intervals from ``day`` to ``until``, the day before the next change.

    ``stake`` is the purchase cost of units bought and sold on the same day.
    """
    window = window_by_day(*POSITION_KEYS)
    change = col("change")
    held_quantity = col("level")
    daily_changes = (
        drop_nulls(bookings, "change")
        .repartition(num_partitions, *POSITION_KEYS)
        .groupBy(*POSITION_KEYS, "day")
        .agg(
            F.sum(change).alias("change"),
            avg("unit_value").alias("unit_value"),
            F.sum(when(change > 0, change)).alias("bought"),
            F.sum(when(change > 0, change * col("unit_value"))).alias("paid"),
        )
    )
    return with_zero_floor(
        daily_changes.withColumn("net", F.sum(change).over(window)), window
    ).withColumns(
        {
            "until": coalesce(date_sub(lead("day").over(window), 1), last_day),
            "stake": when(
                held_quantity < col("bought"),
                col("paid") * (1 - held_quantity / col("bought")),
            ),
        }
    )


def _daily_cash(
    bookings: DataFrame, holdings: DataFrame, num_partitions: int
) -> DataFrame:
    """Return the cash balance (``level``) and external flows (``paid_in``, ``paid_out``) per account and day.

    Daily netting hides the capital used for day trades, so any part of their cost that exceeds the account's available
    cash is treated as an inflow.
    """
    window = window_by_day("account")
    transfer = col("transfer")
    day_trade_costs = drop_nulls(holdings, "stake").select("account", "day", "stake")
    entries = bookings.unionByName(
        day_trade_costs, allowMissingColumns=True
    ).repartition(num_partitions, "account", "day")
    daily_flows = entries.groupBy("account", "day").agg(
        F.sum("cash").alias("cash"),
        F.sum(greatest(transfer, lit(0))).alias("paid_in"),
        F.sum(greatest(-transfer, lit(0))).alias("paid_out"),
        F.max("stake").alias("stake"),
    )
    daily_flows = daily_flows.repartition(num_partitions, "account")
    net_cash = F.sum("cash").over(window)
    intraday_balance = to_money(
        net_cash - col("cash") + col("paid_in") - zeroifnull("stake")
    )
    balances = with_zero_floor(
        daily_flows.withColumns(
            {"net": net_cash, "lowest": least(net_cash, intraday_balance)}
        ),
        window,
        "lowest",
    )
    return balances.select(
        "account",
        "day",
        "level",
        (col("paid_in") + col("top_up")).alias("paid_in"),
        "paid_out",
    )


def _valuation_days(
    daily_cash: DataFrame, holdings: DataFrame, last_day: Column, num_partitions: int
) -> DataFrame:
    """Return each account's sub-period end dates with its ``cash`` balance and external flows."""
    day, top_up = col("day"), col("top_up")
    in_kind_inflows = holdings.filter(top_up > 0).select(
        "account", day, (top_up * col("unit_value")).alias("paid_in")
    )
    flows = daily_cash.unionByName(
        in_kind_inflows, allowMissingColumns=True
    ).repartition(num_partitions, "account")
    has_external_flow = (col("paid_in") > 0) | (col("paid_out") > 0)
    is_booking_day = col("place") == 0
    candidate_days = when(has_external_flow, array(day, last_day, day - 1)).otherwise(
        array(day, last_day)
    )
    return (
        flows.select(
            "account",
            "level",
            "paid_in",
            "paid_out",
            posexplode(candidate_days).alias("place", "day"),
        )
        .groupBy("account", day)
        .agg(
            F.max(when(is_booking_day, col("level"))).alias("level"),
            F.sum(when(is_booking_day, col("paid_in"))).alias("paid_in"),
            F.sum(when(is_booking_day, col("paid_out"))).alias("paid_out"),
            bool_or(~is_booking_day | has_external_flow).alias("is_valued"),
        )
        .withColumn(
            "cash", last("level", ignorenulls=True).over(window_by_day("account"))
        )
        .filter("is_valued")
    )


def _daily_vwap(bookings: DataFrame, num_partitions: int) -> DataFrame:
    """Return the VWAP per ISIN and trading day. The first quote has a null date, so it also applies to earlier days."""
    quantity = F.abs("change")
    is_first = row_number().over(window_by_day("isin")) == 1
    daily_groups = (
        drop_nulls(bookings, "unit_value")
        .repartition(num_partitions, "isin", "day")
        .groupBy("isin", "day")
    )
    quotes = daily_groups.agg(
        (F.sum(quantity * col("unit_value")) / F.sum(quantity)).alias("quote")
    ).repartition(num_partitions, "isin")
    return quotes.select(
        "isin", when(~is_first, col("day")).alias("quote_day"), "quote"
    )


def _with_holdings_value(
    valuations: DataFrame, holdings: DataFrame, quotes: DataFrame, num_partitions: int
) -> DataFrame:
    """Add ``invested``, the market value of the account's holdings on each valuation day.

    Holdings are joined to yearly arrays of valuation days and quotes. To limit skew, the days are exploded only after
    the shuffle by ISIN has distributed a large account's holdings across all tasks.
    """
    day, join_keys = col("day"), ["account", "day"]
    days_by_year = valuations.repartition(num_partitions, "account").groupBy(
        "account", year(day).alias("year")
    )
    days_by_year = days_by_year.agg(sort_array(collect_list(day)).alias("days"))
    yearly_quotes = quotes.repartition(num_partitions, "isin").groupBy(
        "isin", year("quote_day").alias("year")
    )
    yearly_quotes = yearly_quotes.agg(
        sort_array(collect_list(struct("quote_day", "quote"))).alias("quotes")
    )
    yearly_quotes = yearly_quotes.withColumns(
        {"quote_days": col("quotes.quote_day"), "quotes": col("quotes.quote")}
    )
    yearly_quotes = materialize(
        yearly_quotes.withColumn("closing", element_at("quotes", -1))
    )
    yearly_holdings = holdings.filter(col("level") > 0).withColumn(
        "year", explode(sequence(year(day), year("until")))
    )
    days_held = F.slice(
        "days",
        col("past") + 1,
        count_dates_on_or_before("days", col("until")) - col("past"),
    )
    price = coalesce(
        get("quotes", count_dates_on_or_before("quote_days", day) - 1), "opening"
    )
    market_values = (
        null_safe_join(
            yearly_holdings, days_by_year.hint("merge"), ["account", "year"], "inner"
        )
        .withColumn("past", count_dates_on_or_before("days", day - 1))
        .select(*POSITION_KEYS, "year", "level", days_held.alias("days"))
        .repartition(num_partitions, "isin", "year")
        .join(
            lookup_yearly_quotes(yearly_holdings, yearly_quotes, num_partitions),
            ["isin", "year"],
        )
        .withColumn("day", explode_outer("days"))
        .filter(day.isNotNull())
        .select(*join_keys, (col("level") * price).alias("worth"))
        .repartition(num_partitions, *join_keys)
        .groupBy(*join_keys)
        .agg(F.sum("worth").alias("invested"))
    )
    return (
        valuations.repartition(num_partitions, *join_keys)
        .join(market_values.hint("merge"), join_keys, "left")
        .fillna(0.0)
    )


def _chain_link_returns(valuations: DataFrame) -> DataFrame:
    """Chain-link sub-period returns per account.

    A sub-period's capital is its opening value plus inflows. Without capital the return is undefined, so the gain is
    reported separately.
    """
    day = col("day")
    value = col("value")
    capital = col("capital")
    growth = col("growth")
    closing_value = value + col("paid_out")
    periods = (
        valuations.withColumn("value", col("cash") + col("invested"))
        .withColumn(
            "capital",
            lag(value, 1, 0.0).over(window_by_day("account")) + col("paid_in"),
        )
        .withColumn("growth", when(to_money(capital) > 0, closing_value / capital))
    )
    first_date = F.min(when(growth.isNotNull(), day))
    years = (datediff(F.max(day), first_date) + 1) / _DAYS_PER_YEAR
    return periods.groupBy("account").agg(
        first_date.alias("first_date"),
        F.max(day).alias("last_date"),
        count(growth).alias("period_count"),
        to_money(F.sum(col("paid_in") - col("paid_out"))).alias("net_paid_in_sek"),
        to_money(max_by(value, day)).alias("end_value_sek"),
        (product(growth) - 1).alias("total_return"),
        when(years >= 1, F.pow(product(growth), 1 / years) - 1).alias("annual_return"),
        to_money(F.sum(when(growth.isNull(), closing_value))).alias(
            "gain_without_capital_sek"
        ),
    )


def time_weighted_returns(staging: DataFrame, rates: DataFrame) -> DataFrame:
    """Compute each account's total return through the last day of data, also annualised for histories of a year or more.

    ``unvalued_bookings`` counts bookings missing a date, amount or exchange rate, and trades with inconsistent values.
    """
    bookings, metrics = materialize_with_metrics(
        _bookings_in_sek(staging, rates),
        last_day=F.max("day").cast("string"),
        bookings=count("*"),
    )
    last_day = lit(metrics["last_day"]).cast("date")
    dated_bookings = drop_nulls(bookings, "day")
    num_partitions = partitions_for_row_count(staging.sparkSession, metrics["bookings"])
    quotes = materialize(_daily_vwap(dated_bookings, num_partitions))
    transfers = _with_transfers(dated_bookings, quotes)
    holdings = materialize(_holding_intervals(transfers, last_day, num_partitions))
    daily_cash = _daily_cash(transfers, holdings, num_partitions)
    valuations = materialize(
        _valuation_days(daily_cash, holdings, last_day, num_partitions)
    )
    returns = _chain_link_returns(
        _with_holdings_value(valuations, holdings, quotes, num_partitions).repartition(
            num_partitions, "account"
        )
    )
    unvalued_count = count_if(col("is_unvalued") | col("day").isNull()).alias(
        "unvalued_bookings"
    )
    return returns.join(
        drop_nulls(bookings, "account").groupBy("account").agg(unvalued_count),
        "account",
        "right",
    )
