"""Capital gains for Swedish tax reporting: per year and instrument, in SEK, using the average cost method."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when, year

from ledgerlake.functions.bookings import sum_money, filter_trades
from ledgerlake.portfolio.lots import sales_with_cost_basis
from ledgerlake.portfolio.prices import with_home_rate
from ledgerlake.schema import HOME_CURRENCY


def capital_gains(staging: DataFrame, rates: DataFrame) -> DataFrame:
    """Return units sold, proceeds, cost basis and gain per account, tax year and ISIN.

    Each trade is converted at the rate as of its trade date, so gains include FX gains. Units sold without a known
    purchase are reported as ``uncovered_units`` and excluded from the amounts.

    Trades with no amount or exchange rate still change the position: such sales add neither proceeds nor cost, and such
    purchases are valued at the current average cost. ``unvalued_trades`` counts the year's unvalued sales and all
    earlier unvalued purchases, so rows with a non-zero count need review. A null currency defaults to SEK.
    """
    trades = filter_trades(staging).fillna({"transaction_currency": HOME_CURRENCY})
    trades_with_rates = with_home_rate(trades, rates, "transaction_currency")
    sales = sales_with_cost_basis(
        trades_with_rates.withColumn("amount", col("amount") * col("sek_rate"))
    )
    sold_units = -col("change")
    covered_units = col("covered_quantity")
    is_valued = col("amount").isNotNull()
    totals = sales.groupBy(
        "account", year("transaction_date").alias("tax_year"), "isin"
    ).agg(
        count("*").alias("sale_count"),
        F.sum(covered_units).alias("covered_units"),
        F.sum(sold_units - covered_units).alias("uncovered_units"),
        (count_if(~is_valued) + F.max("unvalued_buys")).alias("unvalued_trades"),
        sum_money(F.abs("amount").cast("double") * covered_units / sold_units).alias(
            "proceeds_sek"
        ),
        sum_money(when(is_valued, col("cost_basis"))).alias("cost_sek"),
    )
    return totals.withColumn("gain_sek", col("proceeds_sek") - col("cost_sek"))
