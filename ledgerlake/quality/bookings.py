"""Consistency checks within and across bookings."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    signum,
    trunc,
    when,
)

from ledgerlake.functions.bookings import (
    drop_nulls,
    is_trade,
    signed_quantity,
    filter_trades,
)
from ledgerlake.functions.isin import isin_status
from ledgerlake.operators.joins import null_safe_join
from ledgerlake.operators.medians import median_summary
from ledgerlake.schema import DIVIDEND
from ledgerlake.scratch import materialize


def find_amount_mismatches(
    staging: DataFrame, tolerance: Decimal = Decimal("0.01")
) -> DataFrame:
    """Find single-currency trades whose amount differs from the one computed from quantity, price and fee."""
    amount = col("amount")
    expected = col("expected_amount")
    single_currency_trades = filter_trades(
        staging, "quantity", "price", "amount"
    ).filter(col("transaction_currency") == col("instrument_currency"))
    computed = -(col("quantity") * col("price")) - coalesce("fee", lit(0))
    return (
        single_currency_trades.select(
            "stg_transaction_id",
            "account",
            amount,
            computed.cast("decimal(24,4)").alias("expected_amount"),
        )
        .withColumn("difference", (amount - expected).cast("decimal(24,4)"))
        .filter(F.abs("difference") > tolerance)
        .withColumn(
            "finding",
            when(signum(amount) * signum(expected) < 0, "sign").otherwise("size"),
        )
    )


def find_price_outliers(
    staging: DataFrame, factor: int = 5, min_peers: int = 3
) -> DataFrame:
    """Find trades priced above or below the instrument's monthly median by a ratio greater than ``factor``."""
    group_keys = ["isin", "month_start"]
    price = col("price")
    median = col("median_price")
    priced_trades = (
        filter_trades(staging, "isin", "transaction_date")
        .filter(price > 0)
        .select(
            "stg_transaction_id",
            "isin",
            trunc("transaction_date", "month").alias("month_start"),
            price,
        )
    )
    # Few months contain an outlier, so this table is usually small enough for Spark to broadcast.
    outlier_months = materialize(
        median_summary(priced_trades, group_keys, "price")
        .withColumn("median_price", col("median").cast("decimal(11,5)"))
        .filter(
            (col("count") >= min_peers)
            & ((col("high") > median * factor) | (col("low") * factor < median))
        )
        .select(*group_keys, median, col("count").alias("peer_count"))
    )
    finding = when(price > median * factor, "high").when(price * factor < median, "low")
    return (
        null_safe_join(priced_trades, outlier_months, group_keys, "inner")
        .select(
            "stg_transaction_id",
            "isin",
            price,
            median,
            "peer_count",
            finding.alias("finding"),
        )
        .filter(col("finding").isNotNull())
    )


def reconcile_dividend_holdings(staging: DataFrame) -> DataFrame:
    """Compare dividend quantities with prior-day holdings. A mismatch suggests a missing or duplicate trade."""
    position_day_keys = ["account", "isin", "transaction_date"]
    bookings = drop_nulls(staging, *position_day_keys)
    is_dividend = col("transaction_type") == DIVIDEND
    affects_position = is_trade() & col("quantity").isNotNull()
    daily_changes = (
        bookings.filter(is_dividend | affects_position)
        .groupBy(*position_day_keys)
        .agg(
            F.sum(when(affects_position, signed_quantity())).alias("change"),
            bool_or(is_dividend).alias("has_dividend"),
        )
    )
    preceding_window = (
        Window.partitionBy("account", "isin")
        .orderBy("transaction_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    holdings = daily_changes.select(
        *position_day_keys,
        "has_dividend",
        coalesce(F.sum("change").over(preceding_window), lit(0)).alias("held_quantity"),
        F.max(when(col("change").isNotNull(), col("transaction_date")))
        .over(preceding_window)
        .alias("last_trade_date"),
    ).filter("has_dividend")
    held_quantity = col("held_quantity")
    quantity = col("quantity")
    status = (
        when(held_quantity <= 0, "not_held")
        .when(quantity.isNull(), "no_quantity")
        .when(quantity == held_quantity, "matches")
        .otherwise("differs")
    )
    return null_safe_join(
        bookings.filter(is_dividend), holdings, position_day_keys
    ).select(
        "stg_transaction_id",
        quantity.alias("dividend_quantity"),
        held_quantity,
        "last_trade_date",
        status.alias("status"),
    )


def isin_report(staging: DataFrame, dimension: DataFrame) -> DataFrame:
    """Report each ISIN's validity, distinct name and currency counts, and number of dimension rows."""
    usage = (
        drop_nulls(staging, "isin")
        .groupBy("isin", "instrument_name", "instrument_currency")
        .agg(count("*").alias("rows"))
        .groupBy("isin")
        .agg(
            F.sum("rows").alias("row_count"),
            count_distinct("instrument_name").alias("name_count"),
            count_distinct("instrument_currency").alias("currency_count"),
        )
    )
    dimension_counts = dimension.groupBy("isin").agg(count("*").alias("dimension_rows"))
    return usage.join(dimension_counts, "isin", "left").select(
        "isin",
        isin_status(col("isin")).alias("status"),
        "row_count",
        "name_count",
        "currency_count",
        coalesce("dimension_rows", lit(0)).alias("dimension_rows"),
    )
