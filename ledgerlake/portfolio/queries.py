"""Price, position and performance queries over a snapshot folder."""

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.portfolio import (
    holdings,
    lots,
    money_weighted,
    performance,
    prices,
    taxes,
    time_weighted,
    valuation,
)
from ledgerlake.schema import MARKET_PRICES
from ledgerlake.scratch import materialize
from ledgerlake.sources.snapshot import Snapshot


def daily_cash_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Return each account's cash balance over time."""
    return holdings.cash_balances(Snapshot(spark, folder).staging)


def result_drawdown(spark: SparkSession, folder: str) -> DataFrame:
    """Return each account's maximum drawdown of cumulative realised P&L."""
    return performance.drawdowns(Snapshot(spark, folder).staging)


def rolling_30_day_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Return each account's P&L, fees, win rate and distinct instrument count over a rolling 30-day window."""
    return performance.trailing_performance(Snapshot(spark, folder).staging)


def win_loss_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each account's longest winning and losing streaks and its current streak."""
    return performance.streaks(Snapshot(spark, folder).staging)


def daily_result_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Return the volatility and tail risk of each account's daily P&L."""
    return performance.result_risk(Snapshot(spark, folder).staging)


def daily_instrument_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Return each instrument's daily volume, price range and volume-weighted average price."""
    return prices.daily_prices(Snapshot(spark, folder).staging)


def daily_exchange_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily exchange rates derived from bronze records."""
    return prices.exchange_rates(Snapshot(spark, folder).bronze)


def convert_amounts_to_sek(spark: SparkSession, folder: str) -> DataFrame:
    """Convert each booking's amount and result to SEK."""
    snapshot = Snapshot(spark, folder)
    return prices.amounts_in_sek(
        snapshot.staging, prices.exchange_rates(snapshot.bronze)
    )


def position_money_weighted_return(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the money-weighted rate of return of each closed position."""
    return money_weighted.money_weighted_returns(Snapshot(spark, folder).staging)


def account_time_weighted_return(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each account's time-weighted return, which excludes the effect of deposits and withdrawals."""
    snapshot = Snapshot(spark, folder)
    return time_weighted.time_weighted_returns(
        snapshot.staging, materialize(prices.exchange_rates(snapshot.bronze))
    )


def daily_account_value(spark: SparkSession, folder: str) -> DataFrame:
    """Store and return each account's daily cash balance, market value of holdings and external cash flows."""
    snapshot = Snapshot(spark, folder)
    rates = prices.exchange_rates(snapshot.bronze)
    closing_prices = snapshot.read(MARKET_PRICES)
    return snapshot.results.store(
        "gold.daily_account_values",
        valuation.daily_values(snapshot.staging, rates, closing_prices),
    )


def open_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each account's open positions, valued at the latest trade prices."""
    return holdings.current_positions(Snapshot(spark, folder).staging)


def month_end_holdings(spark: SparkSession, folder: str) -> DataFrame:
    """Store and return month-end snapshots of each account's holdings."""
    snapshot = Snapshot(spark, folder)
    return snapshot.results.store(
        "gold.month_end_holdings", holdings.month_end_positions(snapshot.staging)
    )


def fifo_lot_matching(spark: SparkSession, folder: str) -> DataFrame:
    """Match sales to purchases in FIFO order."""
    return lots.match_fifo_lots(Snapshot(spark, folder).staging)


def average_cost_basis(spark: SparkSession, folder: str) -> DataFrame:
    """Return the moving average cost basis of each sale."""
    return lots.average_costs(Snapshot(spark, folder).staging)


def round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Group trades per account and instrument into round trips, each from opening a position to closing it."""
    return lots.summarize_round_trips(
        lots.assign_round_trips(Snapshot(spark, folder).staging)
    )


def result_by_holding_period(spark: SparkSession, folder: str) -> DataFrame:
    """Return each account's round trip performance by holding period bucket."""
    return lots.outcomes_by_holding_period(round_trips(spark, folder))


def yearly_capital_gains(spark: SparkSession, folder: str) -> DataFrame:
    """Return proceeds, average cost basis and gain in SEK per account, year and instrument for tax reporting."""
    snapshot = Snapshot(spark, folder)
    return taxes.capital_gains(snapshot.staging, prices.exchange_rates(snapshot.bronze))


def opposite_direction_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Return the periods in which an account held both bull and bear certificates on the same asset."""
    snapshot = Snapshot(spark, folder)
    return holdings.opposing_position_periods(snapshot.staging, snapshot.instruments)
