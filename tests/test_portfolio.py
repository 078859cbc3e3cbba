"""Tests for cost basis and returns against Python reference implementations and worked examples."""

import math
import re
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from ledgerlake import session
from ledgerlake.portfolio import queries
from ledgerlake.schema import (
    BUY,
    CHARGE,
    DEPOSIT,
    DIVIDEND,
    INTEREST,
    SELL,
    TAX,
    WITHDRAWAL,
)
from ledgerlake.specification import load_specification_sql
from tests.support import (
    assert_same_rows,
    get_query_plan,
    read_rows,
    collect_rows,
    run_sql,
    staged,
    write_snapshot,
)


def group_bookings_by_position(
    snapshot_dir: str, transaction_types: tuple[str, ...], needed: str = "amount"
) -> dict[tuple, list[dict]]:
    positions = defaultdict(list)
    for row in read_rows(snapshot_dir, "stg_transactions"):
        if row["transaction_type"] in transaction_types and None not in (
            row["account"],
            row["isin"],
            row["transaction_date"],
            row[needed],
        ):
            positions[row["account"], row["isin"]].append(row)
    return positions


def buys_first(row: dict) -> tuple:
    return (
        row["transaction_date"],
        row["transaction_type"] == SELL,
        row["stg_transaction_id"],
    )


def test_average_cost(spark, snapshot):
    expected = []
    for rows in group_bookings_by_position(snapshot, (BUY, SELL)).values():
        units, cost = 0, Decimal(0)
        for row in sorted(rows, key=buys_first):
            quantity = abs(row["quantity"] or 0)
            if quantity and row["transaction_type"] == BUY:
                units = units + quantity
                cost = cost + abs(row["amount"])
            elif quantity:
                covered = min(quantity, units)
                cost_basis = cost if covered == units else cost * covered / units
                units, cost = units - covered, cost - cost_basis
                sale = {
                    "covered_quantity": covered,
                    "cost_basis": float(cost_basis),
                    "units_after": units,
                    "cost_after": float(cost),
                }
                expected.append(
                    sale
                    | {
                        "stg_transaction_id": row["stg_transaction_id"],
                        "reported_result": row["result"],
                    }
                )
    assert_same_rows(queries.average_cost_basis(spark, snapshot), expected)


def test_money_weighted_return_gives_zero_net_present_value(spark, sample):
    returns_by_position = {
        (row["account"], row["isin"]): row
        for row in collect_rows(queries.position_money_weighted_return(spark, sample))
    }
    for position, rows in group_bookings_by_position(
        sample, (BUY, SELL, DIVIDEND)
    ).items():
        cash_flows, units = defaultdict(Decimal), 0
        for row in rows:
            cash_flows[row["transaction_date"]] += row["amount"]
            units += {BUY: 1, SELL: -1, DIVIDEND: 0}[row["transaction_type"]] * abs(
                row["quantity"] or 0
            )
        outflows, inflows = (
            {day: amount for day, amount in cash_flows.items() if amount * sign > 0}
            for sign in (-1, 1)
        )
        if units == 0 and outflows and inflows and max(outflows) < min(inflows):
            row = returns_by_position.pop(position)
            assert (row["first_date"], row["last_date"]) == (
                min(outflows),
                max(inflows),
            )
            assert (row["invested"], row["returned"]) == (
                -sum(outflows.values()),
                sum(inflows.values()),
            )
            discounted_outflows, discounted_inflows = (
                sum(
                    abs(float(amount))
                    / row["daily_growth"] ** (day - row["first_date"]).days
                    for day, amount in flows.items()
                )
                for flows in (outflows, inflows)
            )
            assert math.isclose(discounted_outflows, discounted_inflows, rel_tol=1e-9)
    assert not returns_by_position


def make_trade_row(day: str, quantity: int, price: float, **overrides) -> dict:
    transaction_type = BUY if quantity > 0 else SELL
    return {
        "transaction_date": day,
        "transaction_type": transaction_type,
        "isin": "X",
        "quantity": quantity,
        "price": price,
        "amount": -quantity * price,
    } | overrides


def make_cash_row(day: str, amount: float, **overrides) -> dict:
    return {
        "transaction_date": day,
        "transaction_type": DEPOSIT if amount > 0 else WITHDRAWAL,
        "amount": amount,
    } | overrides


def test_money_weighted_return_handles_extreme_values(spark, tmp_path):
    rows = staged(
        *(
            make_trade_row(day, 1, 1, amount=-0.01)
            for day in ("2020-01-01", "2025-01-01")
        ),
        make_trade_row("2025-01-02", -2, 1, amount=99_999_999.99),
        *(
            make_trade_row(day, quantity, 10, account="even")
            for day, quantity in (
                ("2020-01-01", 1),
                ("2021-01-01", 1),
                ("2022-01-01", -2),
            )
        ),
        make_trade_row("2020-01-01", 2, 1, amount=-99_999_999.99, account="ruin"),
        *(
            make_trade_row(day, -1, 1, amount=0.01, account="ruin")
            for day in ("2020-01-02", "2025-01-01")
        ),
    )
    result = queries.position_money_weighted_return(
        spark, write_snapshot(tmp_path, stg_transactions=rows)
    )
    growth = {row["account"]: row["daily_growth"] for row in collect_rows(result)}
    assert growth["even"] == 1
    assert 0.01 * (growth["A"] ** 1828 + growth["A"]) == pytest.approx(99_999_999.99)
    assert 0.01 * (growth["ruin"] ** -1827 + growth["ruin"] ** -1) == pytest.approx(
        99_999_999.99
    )


def test_time_weighted_return_is_independent_of_invested_amount(spark, tmp_path):
    market_trades = [
        make_trade_row(day, 1, price, account=None)
        for day, price in (("2024-02-01", 110), ("2024-06-01", 99))
    ]
    rows = staged(
        *market_trades,
        # Buy and hold: the price rises 10%, then falls 10%.
        make_cash_row("2024-01-01", 1000, account="steady"),
        make_trade_row("2024-01-01", 10, 100, account="steady"),
        # Also fully invested, but with ten times the capital during the decline.
        make_cash_row("2024-01-01", 1000, account="late"),
        make_trade_row("2024-01-01", 10, 100, account="late"),
        make_cash_row("2024-03-01", 9900, account="late"),
        make_trade_row("2024-03-01", 90, 110, account="late"),
        # Receives a dividend, then sells and withdraws at the peak price.
        make_cash_row("2024-01-01", 1000, account="early"),
        make_trade_row("2024-01-01", 10, 100, account="early"),
        {
            "transaction_date": "2024-02-15",
            "transaction_type": DIVIDEND,
            "amount": 100,
            "account": "early",
        },
        make_trade_row("2024-03-01", -10, 110, account="early"),
        make_cash_row("2024-03-01", -1200, account="early"),
        # The deposit is missing from the export, and one price is off by a factor of 100.
        make_trade_row("2024-01-01", 10, 100, account="patchy"),
        make_trade_row("2024-03-01", 1, 11_000, amount=-110, account="patchy"),
        # A sale with no matching buy, followed only by a deposit.
        make_trade_row("2024-03-01", -5, 110, account="idle"),
        make_cash_row("2024-04-01", 5000, account="idle"),
        {"account": "undated", "transaction_type": DEPOSIT, "amount": 1},
    )
    result = collect_rows(
        queries.account_time_weighted_return(
            spark, write_snapshot(tmp_path, stg_transactions=rows)
        )
    )
    expected = {
        "steady": -0.01,
        "late": -0.01,
        "early": 0.2,
        "patchy": -0.01,
        "idle": 0.0,
        "undated": None,
    }
    assert {row["account"]: row["total_return"] for row in result} == pytest.approx(
        expected
    )
    assert {row["account"]: row["end_value_sek"] for row in result} == {
        "steady": 990,
        "late": 9900,
        "early": 0,
        "patchy": 1089,
        "idle": 5550,
        "undated": None,
    }
    assert {row["account"] for row in result if row["unvalued_bookings"]} == {
        "patchy",
        "undated",
    }


def test_transactions_after_realized_gain_do_not_change_return(spark, tmp_path):
    gain_rows = [
        make_cash_row("2024-01-01", 1000),
        make_trade_row("2024-01-02", 10, 100),
        make_trade_row("2024-02-01", -10, 200),
    ]
    scenarios = {
        "nothing": [],
        "deposits": [
            make_cash_row("2024-03-01", 100_000),
            make_cash_row("2024-04-01", 100),
            make_cash_row("2024-05-01", 100),
        ],
        "buys again": [make_trade_row("2024-03-01", 10, 200)],
        "trades within a day": [
            make_trade_row("2024-03-01", 500, 200),
            make_trade_row("2024-03-01", -500, 200),
        ],
        "has no amount": [make_trade_row("2024-03-01", 3, 200, amount=None)],
    }
    rows = staged(
        *(
            row | {"account": name}
            for name, later_rows in scenarios.items()
            for row in gain_rows + later_rows
        )
    )
    result = collect_rows(
        queries.account_time_weighted_return(
            spark, write_snapshot(tmp_path, stg_transactions=rows)
        )
    )
    assert {row["account"]: row["total_return"] for row in result} == pytest.approx(
        dict.fromkeys(scenarios, 1.0)
    )
    assert [
        (row["account"], row["end_value_sek"])
        for row in result
        if row["unvalued_bookings"]
    ] == [("has no amount", 2600)]


def test_charges_on_emptied_account_do_not_change_return(spark, tmp_path):
    rows = staged(
        make_cash_row("2023-12-01", -70, transaction_type=CHARGE),
        make_cash_row("2024-01-01", 10_000),
        make_trade_row("2024-01-01", 100, 100),
        make_trade_row("2024-02-01", -100, 110),
        make_cash_row("2024-02-02", -10_950),
        make_cash_row("2024-03-01", -50, transaction_type=CHARGE),
        make_cash_row("2024-04-01", 10_000),
    )
    (row,) = collect_rows(
        queries.account_time_weighted_return(
            spark, write_snapshot(tmp_path, stg_transactions=rows)
        )
    )
    assert row["total_return"] == pytest.approx(0.1)


def test_day_trade_return_uses_purchase_cost_when_deposit_is_missing(spark, tmp_path):
    rows = staged(
        make_trade_row("2024-01-01", 100, 100), make_trade_row("2024-01-01", -100, 97)
    )
    (row,) = collect_rows(
        queries.account_time_weighted_return(
            spark, write_snapshot(tmp_path, stg_transactions=rows)
        )
    )
    assert row["total_return"] == pytest.approx(-0.03)


def test_valuation_partition_count_scales_with_holdings(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(session, "_ROWS_PER_TASK", 4)
    purchases = [
        make_trade_row("2021-03-01", 10, 100) | {"isin": f"X{i}"} for i in range(20)
    ]
    repricing_trades = [
        make_trade_row("2023-03-01", 1, 110) | {"isin": f"X{i}", "account": "B"}
        for i in range(20)
    ]
    rows = staged(
        *purchases,
        *repricing_trades,
        {"transaction_type": DEPOSIT, "transaction_date": "2025-03-01", "amount": 5},
    )
    result = queries.account_time_weighted_return(
        spark, write_snapshot(tmp_path, stg_transactions=rows)
    )
    assert re.search(
        r"hashpartitioning\(isin#\d+, year#\d+, 11\)", get_query_plan(result)
    )
    returns = {row["account"]: row["total_return"] for row in collect_rows(result)}
    assert returns == pytest.approx({"A": 0.1, "B": 0})


def test_time_weighted_return_is_defined_on_dirty_data(spark, snapshot):
    returns = [
        row["total_return"]
        for row in collect_rows(queries.account_time_weighted_return(spark, snapshot))
    ]
    assert returns and all(value is None or -1 <= value < math.inf for value in returns)


def test_capital_gains_match_reference_implementation(spark, snapshot):
    converted = run_sql(snapshot, load_specification_sql("convert_amounts_to_sek"))
    rates = {row["stg_transaction_id"]: row["sek_rate"] for row in converted}
    expected = defaultdict(Counter)
    for (account, isin), rows in group_bookings_by_position(
        snapshot, (BUY, SELL), needed="quantity"
    ).items():
        units = 0
        cost = Decimal(0)
        unvalued_buys = 0
        unvalued_sales = Counter()
        for row in sorted(rows, key=buys_first):
            quantity = abs(row["quantity"])
            year = row["transaction_date"].year
            rate = (
                1
                if row["transaction_currency"] is None
                else rates[row["stg_transaction_id"]]
            )
            is_valued = None not in (rate, row["amount"])
            value = (
                abs(row["amount"]) * rate
                if is_valued
                else cost * quantity / (units or 1)
            )
            if quantity and row["transaction_type"] == BUY:
                units = units + quantity
                cost = cost + value
                unvalued_buys = unvalued_buys + (not is_valued)
            elif quantity:
                covered = min(quantity, units)
                cost_basis = cost * covered / (units or 1)
                proceeds = value * covered / quantity
                units, cost = units - covered, cost * (units - covered) / (units or 1)
                unvalued_sales[year] += not is_valued
                expected[account, year, isin].update(
                    sale_count=1,
                    covered_units=covered,
                    uncovered_units=quantity - covered,
                    proceeds_sek=proceeds * is_valued,
                    cost_sek=cost_basis * is_valued,
                )
                expected[account, year, isin]["unvalued_trades"] = (
                    unvalued_buys + unvalued_sales[year]
                )
    result = collect_rows(queries.yearly_capital_gains(spark, snapshot))
    assert len(result) == len(expected) > 0
    rounding_tolerance = Decimal("0.00501")
    for row in result:
        expected_metrics = expected[row["account"], row["tax_year"], row["isin"]]
        assert all(
            abs(row[name] - exact) <= rounding_tolerance
            for name, exact in expected_metrics.items()
        )
        assert row["gain_sek"] == row["proceeds_sek"] - row["cost_sek"]


def test_daily_values_match_reference_implementation(spark, snapshot):
    converted = run_sql(snapshot, load_specification_sql("convert_amounts_to_sek"))
    amounts = {row["stg_transaction_id"]: row["amount_sek"] or 0 for row in converted}
    quotes = defaultdict(dict)
    transactions = defaultdict(lambda: defaultdict(list))
    for row in sorted(
        read_rows(snapshot, "market_prices"), key=lambda row: row["price_id"]
    ):
        is_valid = row["isin"] is not None and (row["close_sek"] or 0) > 0
        quotes[row["price_date"]] |= {row["isin"]: row["close_sek"]} if is_valid else {}
    type_order = {DEPOSIT: 0, BUY: 1, SELL: 2}
    rows = [
        row
        for row in read_rows(snapshot, "stg_transactions")
        if row["account"] is not None
    ]
    for row in sorted(
        rows,
        key=lambda row: (
            type_order.get(row["transaction_type"], 3),
            row["stg_transaction_id"],
        ),
    ):
        transactions[row["transaction_date"]][row["account"]].append(row)

    prices, balances, holdings, expected = {}, Counter(), defaultdict(Counter), []
    for day in sorted((quotes.keys() | transactions) - {None}):
        prices |= quotes.get(day, {})
        for account in transactions[day].keys() | (balances if day in quotes else ()):
            positions, transfers, unvalued_count = holdings[account], [], 0
            for row in transactions[day].get(account, []):
                transaction_type = row["transaction_type"]
                amount = amounts[row["stg_transaction_id"]]
                price = prices.get(row["isin"], 0)
                if sign := {BUY: 1, SELL: -1}.get(transaction_type):
                    amount = -sign * abs(amount)
                    units_delta = sign * abs(row["quantity"] or 0)
                    if not (amount and units_delta and price):
                        transfers, unvalued_count = [
                            *transfers,
                            amount + units_delta * price,
                        ], unvalued_count + 1
                    transfers.append(
                        max(-positions[row["isin"]] - units_delta, 0) * price
                    )
                    positions[row["isin"]] = max(
                        positions[row["isin"]] + units_delta, 0
                    )
                elif transaction_type not in (DIVIDEND, INTEREST, TAX, CHARGE):
                    transfers.append(amount)
                transfers.append(max(-balances[account] - amount, 0))
                balances[account] = max(balances[account] + amount, 0)
            expected.append(
                {
                    "account": account,
                    "value_date": day,
                    "cash_value": balances[account],
                    "holdings_value": sum(
                        units * prices.get(isin, 0)
                        for isin, units in positions.items()
                        if units
                    ),
                    "moved_in": sum(transfer for transfer in transfers if transfer > 0),
                    "moved_out": -sum(
                        transfer for transfer in transfers if transfer < 0
                    ),
                    "unvalued_trades": unvalued_count,
                }
            )
    assert_same_rows(queries.daily_account_value(spark, snapshot), expected)
