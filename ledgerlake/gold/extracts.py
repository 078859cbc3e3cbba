"""Gold extracts materialized for dashboards because they are too expensive or detailed to compute on every read."""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, when, year

from ledgerlake.functions.bookings import (
    is_buy,
    sum_money,
    coalesce_unknown,
    filter_trades,
)
from ledgerlake.functions.dates import iso_week_label, month_label
from ledgerlake.functions.names import ATTRIBUTES
from ledgerlake.operators.joins import null_safe_join
from ledgerlake.silver.dimensions import instruments_with_attributes

_CUBE_DIMENSIONS = ("trade_year", *ATTRIBUTES)


def _enrich_trades(staging_df: DataFrame, dimension: DataFrame) -> DataFrame:
    return null_safe_join(
        filter_trades(staging_df).drop("instrument_name"),
        instruments_with_attributes(dimension),
        ["isin"],
    )


def trade_details(staging_df: DataFrame, dimension: DataFrame) -> DataFrame:
    """Return all trades enriched with date and instrument attributes, replacing null strings with 'Unknown'."""
    trade_date = col("transaction_date")
    result = col("result")
    outcome = (
        when(result > 0, "win")
        .when(result < 0, "loss")
        .when(result == 0, "flat")
        .otherwise("none")
    )
    return _enrich_trades(staging_df, dimension).select(
        "stg_transaction_id",
        trade_date,
        coalesce_unknown(month_label(trade_date)).alias("trade_month"),
        coalesce_unknown(iso_week_label(trade_date)).alias("trade_week"),
        coalesce_unknown("account").alias("account"),
        when(is_buy(), "buy").otherwise("sell").alias("side"),
        *(
            coalesce_unknown(column).alias(column)
            for column in ("instrument_name", *ATTRIBUTES)
        ),
        coalesce_unknown("transaction_currency").alias("currency"),
        "amount",
        "fee",
        result,
        outcome.alias("outcome"),
    )


def result_cube(staging_df: DataFrame, dimension: DataFrame) -> DataFrame:
    """Build a cube of trade count, active accounts and result per currency. Rolled-up dimensions show 'All'.

    Trades are pre-aggregated by currency, dimensions and account, so the 16 grouping sets expand far fewer rows.
    """
    group_keys = {
        "currency": col("transaction_currency"),
        "trade_year": year("transaction_date").cast("string"),
    }
    group_keys |= {attribute: col(attribute) for attribute in ATTRIBUTES}
    preaggregated_df = (
        _enrich_trades(staging_df, dimension)
        .groupBy(
            *(
                coalesce_unknown(column).alias(name)
                for name, column in group_keys.items()
            ),
            "account",
        )
        .agg(count("*").alias("trades"), F.sum("result").alias("result"))
    )
    grouping_sets = [
        ["currency", *subset]
        for size in range(len(_CUBE_DIMENSIONS) + 1)
        for subset in combinations(_CUBE_DIMENSIONS, size)
    ]
    cube_df = preaggregated_df.groupingSets(
        grouping_sets, "currency", *_CUBE_DIMENSIONS
    ).agg(
        F.sum("trades").alias("trade_count"),
        count_distinct("account").alias("account_count"),
        sum_money("result").alias("result_total"),
    )
    return cube_df.fillna("All", list(_CUBE_DIMENSIONS))
