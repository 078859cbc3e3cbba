"""Approximate aggregates using fixed-size sketches that can be merged across tasks and periods."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    concat,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    substring,
    trunc,
    when,
    xxhash64,
    year,
)

from ledgerlake.functions.bookings import coalesce_unknown, filter_trades
from ledgerlake.functions.dates import month_label

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

# 2^15 registers give a standard error of 0.6%.
_HLL_PRECISION = 15
# The relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000
# This many counters keep the count error below 1/4000 of the row count, regardless of input order.
_TRACKED_INSTRUMENTS = 10_000

_DISTINCT_KEYS = {
    "account": ["account"],
    "instrument": ["isin"],
    "position": ["account", "isin"],
}


def _key_hash(columns: list[str]) -> Column:
    """Hash the key columns, or return null if any is null. Without hashing, the sketch would ignore empty strings."""
    return when(concat(*columns).isNotNull(), xxhash64(*columns))


def build_monthly_activity_sketches(staging_df: DataFrame) -> DataFrame:
    """Build monthly trade counts and HyperLogLog sketches of distinct accounts, instruments and positions."""
    return (
        filter_trades(staging_df, "transaction_date")
        .groupBy(trunc("transaction_date", "month").alias("month_start"))
        .agg(
            count("*").alias("trade_count"),
            *(
                hll_sketch_agg(_key_hash(key), _HLL_PRECISION).alias(f"{name}_sketch")
                for name, key in _DISTINCT_KEYS.items()
            ),
        )
    )


def estimate_active_counts(monthly_sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct accounts, instruments and positions per month, per year and overall without scanning trades."""
    month = month_label(col("month_start"))
    periods = explode(array(month, substring(month, 1, 4), lit("All")))
    return (
        monthly_sketches_df.withColumn("period_name", periods)
        .groupBy("period_name")
        .agg(
            F.sum("trade_count").alias("trade_count"),
            *(
                hll_sketch_estimate(hll_union_agg(f"{name}_sketch")).alias(
                    f"{name}_estimate"
                )
                for name in _DISTINCT_KEYS
            ),
        )
    )


def estimate_trade_size_quantiles(staging_df: DataFrame) -> DataFrame:
    """Estimate percentiles of the absolute trade amount per year and currency. Each estimate is an observed value."""
    cents = (F.abs("amount") * 100).cast("bigint")
    quantiles_df = (
        filter_trades(staging_df, "amount", "transaction_date")
        .groupBy(
            year("transaction_date").alias("trade_year"),
            coalesce_unknown("transaction_currency").alias("currency"),
        )
        .agg(
            count("*").alias("trade_count"),
            percentile_approx(
                cents, [pct / 100 for pct in PERCENTILES], _QUANTILE_ACCURACY
            ).alias("cents"),
        )
    )
    estimates = explode(map_from_arrays(lit(list(PERCENTILES)), "cents")).alias(
        "percentile_no", "cents"
    )
    return quantiles_df.select(
        "trade_year", "currency", estimates, "trade_count"
    ).select(
        "trade_year",
        "currency",
        "percentile_no",
        "trade_count",
        (col("cents").cast("decimal(12,0)") / 100)
        .cast("decimal(10,2)")
        .alias("size_estimate"),
    )


def find_frequent_instruments(
    staging_df: DataFrame, inverse_support: int = 200
) -> DataFrame:
    """Return every ISIN with at least ``1 / inverse_support`` of a year's trades, and none below half that share."""
    top_k = call_function(
        "approx_top_k",
        col("isin"),
        lit(2 * inverse_support),
        lit(max(_TRACKED_INSTRUMENTS, 50 * inverse_support)),
    )
    yearly_df = (
        filter_trades(staging_df, "isin", "transaction_date")
        .groupBy(year("transaction_date").alias("trade_year"))
        .agg(count("*").alias("year_trades"), top_k.alias("top"))
    )
    candidates_df = yearly_df.select("trade_year", "year_trades", inline("top"))
    # Use the midpoint of the inclusion and exclusion thresholds to maximise the error margin on both sides.
    is_frequent = col("count") * 4 * inverse_support >= col("year_trades") * 3
    return candidates_df.filter(is_frequent).select(
        "trade_year",
        col("item").alias("isin"),
        "year_trades",
        col("count").alias("count_estimate"),
    )
