"""Instrument prices and exchange rates derived from bookings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, lit, trim, upper, when

from ledgerlake.functions import cleaning
from ledgerlake.functions.bookings import (
    safe_divide,
    signed_quantity,
    filter_trades,
    abs_quantity,
)
from ledgerlake.operators.joins import join_as_of, get_values_as_of
from ledgerlake.operators.medians import median_summary
from ledgerlake.schema import HOME_CURRENCY

_RATE_TYPE = "decimal(13,7)"


def daily_prices(staging: DataFrame) -> DataFrame:
    """Return volume, price range, VWAP and its ratio to the previous trading day's VWAP per ISIN and day."""
    priced_trades = filter_trades(staging, "isin", "transaction_date").filter(
        (col("price") > 0) & (col("quantity") != 0)
    )
    daily_stats = priced_trades.groupBy("isin", "transaction_date").agg(
        count("*").alias("trade_count"),
        F.sum(abs_quantity()).alias("volume"),
        F.sum(signed_quantity()).alias("net_bought"),
        F.min("price").alias("low_price"),
        F.max("price").alias("high_price"),
        safe_divide(F.sum(abs_quantity() * col("price")), F.sum(abs_quantity())).alias(
            "average_price"
        ),
    )
    date_window = Window.partitionBy("isin").orderBy("transaction_date")
    return daily_stats.withColumns(
        {
            "previous_date": lag("transaction_date").over(date_window),
            "price_ratio": col("average_price")
            / lag("average_price").over(date_window),
        }
    )


def lookup_yearly_quotes(
    lookup_keys: DataFrame, yearly_quotes: DataFrame, num_partitions: int
) -> DataFrame:
    """Return the ``opening`` price and any matching ``yearly_quotes`` row for each ISIN and year in ``lookup_keys``.

    The opening price is the ``closing`` of the latest earlier year; a null year sorts first. The rows contain arrays
    that are much larger in memory than on disk, so they are partitioned for a sort-merge join and never broadcast.
    """
    join_keys = ["isin", "year"]
    closing_prices = yearly_quotes.select(
        "isin", (col("year") + 1).alias("next_year"), col("closing").alias("opening")
    )
    opening_prices = get_values_as_of(
        lookup_keys.repartition(num_partitions, *join_keys),
        closing_prices,
        ["isin"],
        "year",
        "next_year",
    )
    quote_arrays = yearly_quotes.repartition(num_partitions, *join_keys).hint("merge")
    return (
        opening_prices.repartition(num_partitions, *join_keys)
        .join(quote_arrays, join_keys, "left")
        .drop("next_year", "closing")
        .hint("merge")
    )


def exchange_rates(bronze: DataFrame) -> DataFrame:
    """Summarise exchange rates per currency pair and day. Reads bronze because staging drops the rate column."""

    def parse_currency(column: str) -> Column:
        code = upper(trim(column))
        return when(code.rlike(r"\A[A-Z]{3}\z"), code)

    group_keys = ["from_currency", "to_currency", "rate_date"]
    quotes = (
        bronze.filter(col("valutakurs").isNotNull())
        .select(
            parse_currency("instrumentvaluta").alias("from_currency"),
            parse_currency("transaktionsvaluta").alias("to_currency"),
            cleaning.parse_date(trim("datum")).alias("rate_date"),
            cleaning.parse_decimal(
                cleaning.normalise_number(col("valutakurs")), "decimal(12,6)"
            ).alias("rate"),
        )
        .filter(
            (col("from_currency") != col("to_currency"))
            & col("rate_date").isNotNull()
            & (col("rate") > 0)
        )
    )
    return median_summary(quotes, group_keys, "rate").select(
        *group_keys,
        col("count").alias("quote_count"),
        col("low").alias("low_rate"),
        col("high").alias("high_rate"),
        col("median").cast(_RATE_TYPE).alias("median_rate"),
    )


def with_home_rate(
    bookings: DataFrame, rates: DataFrame, currency_col: str
) -> DataFrame:
    """Add the latest ``sek_rate`` for ``currency_col`` as of each booking date, along with its ``rate_date``."""
    rate_history = rates.filter(col("to_currency") == HOME_CURRENCY).select(
        col("from_currency").alias(currency_col),
        "rate_date",
        col("median_rate").alias("sek_rate"),
    )
    rate = when(col(currency_col) == HOME_CURRENCY, lit(1).cast(_RATE_TYPE)).otherwise(
        col("sek_rate")
    )
    return join_as_of(
        bookings, rate_history, [currency_col], "transaction_date", "rate_date"
    ).withColumn("sek_rate", rate)


def amounts_in_sek(staging: DataFrame, rates: DataFrame) -> DataFrame:
    """Convert each booking's amount and result to SEK. Both are null if no rate exists as of the booking date."""
    return with_home_rate(staging, rates, "transaction_currency").select(
        "stg_transaction_id",
        "rate_date",
        "sek_rate",
        *(
            (col(column) * col("sek_rate")).cast("decimal(18,2)").alias(f"{column}_sek")
            for column in ("amount", "result")
        ),
    )
