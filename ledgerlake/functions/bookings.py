"""Expressions over staged bookings: trade filters, signed quantities, monetary totals and report labels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    sha2,
    struct,
    to_json,
    try_divide,
    unhex,
    when,
)

from ledgerlake.schema import BUY, SELL

MONEY_TYPE = "decimal(20,2)"
UNKNOWN = "Unknown"


def is_trade() -> Column:
    """Return true for buys and sells, or null if the transaction type is null."""
    return col("transaction_type").isin(BUY, SELL)


def is_buy() -> Column:
    return col("transaction_type") == BUY


def filter_trades(bookings_df: DataFrame, *required_columns: str) -> DataFrame:
    """Return the buys and sells with no nulls in ``required_columns``."""
    return drop_nulls(bookings_df.filter(is_trade()), *required_columns)


def drop_nulls(df: DataFrame, *required_columns: str) -> DataFrame:
    for column in required_columns:
        df = df.filter(col(column).isNotNull())
    return df


def abs_quantity() -> Column:
    """Return the absolute trade quantity, treating null as 0."""
    return F.abs(coalesce(col("quantity").cast("bigint"), lit(0)))


def signed_quantity() -> Column:
    """Return a trade's position change, signed by transaction type because exported signs are unreliable."""
    return when(is_buy(), abs_quantity()).otherwise(-abs_quantity())


def to_money(value: Column) -> Column:
    """Cast ``value`` to ``MONEY_TYPE``, treating null as 0."""
    return coalesce(value, lit(0)).cast(MONEY_TYPE)


def sum_money(value: Column | str) -> Column:
    return to_money(F.sum(value))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null when the denominator is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def coalesce_unknown(label: Column | str) -> Column:
    """Replace null with 'Unknown' for reports. Silver stores unknown values as null."""
    return coalesce(label, lit(UNKNOWN))


def fingerprint(*columns: str) -> Column:
    """Hash the exact column values with SHA-256 to get a compact, null-safe key for wide rows."""
    return unhex(sha2(to_json(struct(*columns)), 256))
