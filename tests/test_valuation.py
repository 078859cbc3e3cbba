"""Tests that daily account values are expanded after the last shuffle and keep full precision."""

from datetime import date
from decimal import Decimal

from ledgerlake.portfolio import prices, valuation
from ledgerlake.schema import BUY, MARKET_PRICES
from ledgerlake.session import settings
from ledgerlake.sources.snapshot import Snapshot
from tests.support import get_query_plan, collect_rows, staged, write_snapshot


def test_daily_values_expand_after_last_shuffle_and_are_exact_beyond_64_bits(
    spark, tmp_path
):
    units, accounts = 2_000_000_000, "ABCDEFGHIJKL"
    purchase = {
        "transaction_type": BUY,
        "transaction_date": "1969-12-30",
        "isin": "X",
        "quantity": units,
        "amount": -1,
    }
    closing_prices = {
        date(1969, 12, 30): Decimal("999999.9999"),
        date(1970, 1, 2): Decimal("0.0001"),
        date(1972, 12, 31): Decimal("500000.5"),
    }
    snapshot_dir = write_snapshot(
        tmp_path,
        stg_transactions=staged(
            *(purchase | {"account": account} for account in accounts * 3)
        ),
        market_prices=[
            {"price_id": price_id, "isin": "X", "price_date": day, "close_sek": close}
            for price_id, (day, close) in enumerate(closing_prices.items())
        ],
    )
    snapshot = Snapshot(spark, snapshot_dir)
    rates = prices.exchange_rates(snapshot.bronze)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}):
        values_df = valuation.daily_values(
            snapshot.staging, rates, snapshot.read(MARKET_PRICES)
        )
        assert "Exchange" not in get_query_plan(values_df).partition("MapInArrow")[0]
        actual = sorted(
            (row["account"], row["value_date"], row["holdings_value"])
            for row in collect_rows(values_df)
        )
    assert actual == [
        (account, day, 3 * units * close)
        for account in accounts
        for day, close in closing_prices.items()
    ]
