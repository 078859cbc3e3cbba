"""The trade and cash fact tables. Every staging row belongs to exactly one of them."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when, xxhash64

from ledgerlake.functions.bookings import is_buy, is_trade
from ledgerlake.functions.dates import date_key
from ledgerlake.operators.joins import null_safe_join
from ledgerlake.schema import FACT_CASH, FACT_TRADES, Table
from ledgerlake.silver.dimensions import instrument_ids


def _select_fact_columns(transactions: DataFrame, fact_table: Table) -> DataFrame:
    with_date_key_df = transactions.withColumn(
        "date_key", date_key(col("transaction_date"))
    )
    return with_date_key_df.select(
        *(column for column in fact_table.columns if column != "instrument_id")
    )


def trade_facts(staging: DataFrame) -> DataFrame:
    """Build fact rows for buys and sells, without ``instrument_id``."""
    side = when(is_buy(), "buy").otherwise("sell")
    return _select_fact_columns(
        staging.filter(is_trade()).withColumn("side", side), FACT_TRADES
    )


def cash_facts(staging: DataFrame) -> DataFrame:
    """Build fact rows for non-trade transactions, including null and unknown types, without ``instrument_id``."""
    cash_df = staging.filter(col("transaction_type").isNull() | ~is_trade())
    return _select_fact_columns(
        cash_df.withColumn("description", col("instrument_name")), FACT_CASH
    )


def with_instrument_id(facts: DataFrame, dimension: DataFrame) -> DataFrame:
    """Look up ``instrument_id`` by ISIN. Facts with a null or unknown ISIN are kept with a null ``instrument_id``.

    Most cash facts have a null ISIN. These never match and would all shuffle to one partition, so their join key is
    salted with ``stg_transaction_id`` to avoid skew.
    """
    salt = when(col("isin").isNull(), col("stg_transaction_id")).otherwise(0)
    lookup_df = instrument_ids(dimension).withColumn(
        "_link", xxhash64("isin", lit(0).cast("bigint"))
    )
    return null_safe_join(
        facts.withColumn("_link", xxhash64("isin", salt)), lookup_df, ["isin", "_link"]
    ).drop("_link")


def linkable(facts: DataFrame, dimension: DataFrame) -> DataFrame:
    """Return facts with a null ``instrument_id`` whose ISIN exists in the dimension."""
    return null_safe_join(
        facts.filter(col("instrument_id").isNull()),
        instrument_ids(dimension),
        ["isin"],
        "left_semi",
    )


def relinked(facts: DataFrame, dimension: DataFrame) -> DataFrame:
    """Return all facts, backfilling null ``instrument_id`` values from the dimension where possible."""
    is_linked = col("instrument_id").isNotNull()
    backfilled_df = with_instrument_id(
        facts.filter(~is_linked).drop("instrument_id"), dimension
    )
    return facts.filter(is_linked).unionByName(backfilled_df)
