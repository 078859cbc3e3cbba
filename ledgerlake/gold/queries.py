"""Gold layer queries over a snapshot folder."""

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.gold import dashboard, extracts, sketches
from ledgerlake.gold.reports import register_session_view
from ledgerlake.sources.snapshot import Snapshot


def _query_view(name: str, spark: SparkSession, folder: str) -> DataFrame:
    return register_session_view(name, Snapshot(spark, folder))


def gold_result_by_direction_issuer_month(
    spark: SparkSession, folder: str
) -> DataFrame:
    """Return the realised result per month, bull or bear direction, issuer and currency."""
    return _query_view("result_by_direction_issuer_month", spark, folder)


def gold_result_by_instrument(spark: SparkSession, folder: str) -> DataFrame:
    """Return trade count, turnover, fees and realised result per instrument."""
    return _query_view("result_by_instrument", spark, folder)


def gold_fees_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Compare commissions with turnover per account and month, including months without trades."""
    return _query_view("fees_by_month", spark, folder)


def gold_cash_flow_by_account_month(spark: SparkSession, folder: str) -> DataFrame:
    """Return deposits, withdrawals, dividends and other cash flows per account and month."""
    return _query_view("cash_flow_by_account_month", spark, folder)


def gold_trade_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return each account's win rate, average win and loss, profit factor, and best and worst trades."""
    return _query_view("trade_stats", spark, folder)


def gold_result_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Return trading activity and result per account and weekday."""
    return _query_view("result_by_weekday", spark, folder)


def gold_result_year_to_date(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly and year-to-date results per account, with a prior-year comparison."""
    return _query_view("result_year_to_date", spark, folder)


def gold_best_and_worst_instruments(spark: SparkSession, folder: str) -> DataFrame:
    """Return each account's three best and three worst instruments."""
    return _query_view("best_and_worst_instruments", spark, folder)


def gold_account_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all accounts by yearly realised result."""
    return _query_view("account_ranking", spark, folder)


def gold_result_by_leverage(spark: SparkSession, folder: str) -> DataFrame:
    """Return each account's result and win rate in bull and bear certificates, grouped by leverage."""
    return _query_view("result_by_leverage", spark, folder)


def gold_net_income_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Return each account's yearly result, dividends and interest, net of tax and charges."""
    return _query_view("net_income_by_year", spark, folder)


def gold_trading_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Return trades, active accounts, wins and losses per calendar day, including days without trades."""
    return _query_view("trading_calendar", spark, folder)


def gold_result_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Materialize and return the cube of result and active accounts by year, asset, direction and issuer."""
    snapshot = Snapshot(spark, folder)
    return snapshot.results.store(
        "gold.result_cube", extracts.result_cube(snapshot.staging, snapshot.instruments)
    )


def gold_trade_details(
    spark: SparkSession, folder: str, dashboard_folder: str | None = None
) -> DataFrame:
    """Publish the dashboard extract of all trades to its fixed path, replacing the previous one, and read it back."""
    snapshot = Snapshot(spark, folder)
    dashboard_folder = dashboard_folder or snapshot.dashboard_folder
    details_df = extracts.trade_details(snapshot.staging, snapshot.instruments)
    dashboard.publish_tables(
        spark, {"gold_trade_details": details_df}, dashboard_folder
    )
    return spark.read.schema(details_df.schema).parquet(
        f"{dashboard_folder}/gold_trade_details"
    )


def approx_active_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate active accounts, instruments and positions per period from materialized monthly sketches."""
    snapshot = Snapshot(spark, folder)
    monthly_sketches_df = sketches.build_monthly_activity_sketches(snapshot.staging)
    return sketches.estimate_active_counts(
        snapshot.results.store("gold.monthly_activity_sketches", monthly_sketches_df)
    )


def approx_trade_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate trade size percentiles per year and currency."""
    return sketches.estimate_trade_size_quantiles(Snapshot(spark, folder).staging)


def approx_frequent_instruments(spark: SparkSession, folder: str) -> DataFrame:
    """Find instruments that account for at least half a percent of a year's trades, using approximate counts."""
    return sketches.find_frequent_instruments(Snapshot(spark, folder).staging)
