"""Tests that evaluate the models using held-out data, brute-force baselines and injected anomalies."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from ledgerlake.learning import queries
from ledgerlake.learning.trading_styles import FEATURES
from ledgerlake.schema import BUY, DEPOSIT, SELL
from tests.support import read_rows, collect_rows, staged, write_snapshot


def test_asset_classifier_beats_majority_baseline_on_held_out_labels(spark, sample):
    predictions = {
        row["instrument_name"]: row
        for row in collect_rows(queries.learn_asset_class(spark, sample))
    }
    labels = [
        row
        for row in read_rows(sample, "instrument_labels")
        if row["instrument_name"] is not None and row["asset_class"]
    ]
    held_out = [row for row in labels if row["label_id"] % 5 == 0]
    ((majority_class, _),) = Counter(
        row["asset_class"] for row in labels if row["label_id"] % 5
    ).most_common(1)
    error_count = sum(
        predictions[row["instrument_name"]]["predicted_class"] != row["asset_class"]
        for row in held_out
    )
    assert 2 * error_count <= sum(
        row["asset_class"] != majority_class for row in held_out
    )
    assert all(0 <= row["confidence"] <= 1 for row in predictions.values())


def test_asset_classifier_does_not_train_on_held_out_labels(spark, tmp_path):
    labels = [
        (1, "Guld", "commodity"),
        (2, "", "commodity"),
        (5, "Aktie", "equity"),
        (6, "Namnlös", None),
        (7, None, "index"),
    ]
    snapshot_dir = write_snapshot(
        tmp_path,
        instrument_labels=[
            dict(zip(("label_id", "instrument_name", "asset_class"), label))
            for label in labels
        ],
        stg_transactions=staged(
            *[{"transaction_type": BUY, "instrument_name": "AKTIE"}] * 2
        ),
    )
    result = collect_rows(queries.learn_asset_class(spark, snapshot_dir))
    assert {row["instrument_name"]: row["trade_count"] for row in result} == {
        "Guld": 0,
        "": 0,
        "Aktie": 0,
        "Namnlös": 0,
        "AKTIE": 2,
    }
    assert all(
        row["predicted_class"] == "commodity" and 0 <= row["confidence"] <= 1
        for row in result
    )


def test_trading_style_clusters_converge(spark, snapshot):
    result = collect_rows(queries.cluster_trading_styles(spark, snapshot))
    points = np.array([[row[name] for name in FEATURES] for row in result])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    clusters = np.array([row["cluster_no"] for row in result])
    assert set(clusters) == {0, 1, 2, 3}
    distances = np.stack(
        [
            ((points - points[clusters == cluster_no].mean(axis=0)) ** 2).sum(axis=1)
            for cluster_no in range(4)
        ],
        axis=1,
    )
    assert (distances.argmin(axis=1) == clusters).mean() >= 0.99
    assert distances[np.arange(len(points)), clusters].sum() <= 0.6 * (points**2).sum()


@pytest.mark.parametrize(
    "trade_counts", [[1, 1], [1] * 50 + [2, 3], [1] * 50 + [2, 2, 3, 40]]
)
def test_few_distinct_feature_vectors_get_one_cluster_each(
    spark, tmp_path, trade_counts
):
    trades = [
        {
            "account": str(account),
            "transaction_type": BUY,
            "transaction_date": "2024-01-02",
        }
        for account, count in enumerate(trade_counts)
        for _ in range(count)
    ]
    result = collect_rows(
        queries.cluster_trading_styles(
            spark, write_snapshot(tmp_path, stg_transactions=staged(*trades))
        )
    )
    assert (
        len({row["cluster_no"] for row in result})
        == len({(row["cluster_no"], row["log_trades"]) for row in result})
        == len(set(trade_counts))
    )


def reference_min_fee_error(values: np.ndarray, fees: np.ndarray) -> float:
    """Return the lowest mean absolute error from a brute-force search over fee schedules.

    Candidates pass through a pair of trades or have their breakpoint at a trade. For large inputs,
    they are built from an evenly spaced sample of trades.
    """
    step = len(values) // 60 + 1
    sampled_values = np.maximum(values[::step], 1e-9)
    sampled_fees = fees[::step]
    candidates = [
        (fee, rate)
        for fee in (0, *sampled_fees)
        for rate in (0, *(sampled_fees / sampled_values))
    ]
    candidates += [
        (fee * min(1, breakpoint_value / value), fee / max(value, breakpoint_value))
        for value, fee in zip(sampled_values, sampled_fees)
        for breakpoint_value in sampled_values
    ]
    return min(
        np.abs(np.maximum(minimum_fee, rate * values) - fees).mean()
        for minimum_fee, rate in set(candidates)
    )


def assert_optimal_fee_terms(spark, snapshot_dir: str) -> None:
    trades_by_account_currency = defaultdict(list)
    for row in read_rows(snapshot_dir, "stg_transactions"):
        if (
            row["transaction_type"] in (BUY, SELL)
            and None not in (row["account"], row["amount"], row["fee"])
            and row["fee"] > 0
        ):
            trades_by_account_currency[
                row["account"], row["transaction_currency"]
            ].append((abs(row["amount"] + row["fee"]), row["fee"]))
    result = collect_rows(queries.fit_fee_schedule(spark, snapshot_dir))
    assert {
        (row["account"], row["transaction_currency"]): row["trade_count"]
        for row in result
    } == {
        key: len(trades)
        for key, trades in trades_by_account_currency.items()
        if len(trades) >= 10
    }
    for row in result:
        values, fees = np.array(
            trades_by_account_currency[row["account"], row["transaction_currency"]],
            dtype=float,
        ).T
        assert row["minimum_fee"] >= 0 and row["fee_rate"] >= 0
        assert row["mean_error"] == pytest.approx(
            np.abs(
                np.maximum(row["minimum_fee"], row["fee_rate"] * values) - fees
            ).mean(),
            abs=1e-9,
        )
        assert row["mean_error"] <= 1.02 * reference_min_fee_error(values, fees) + 0.005


def test_fee_schedule_fits_as_well_as_brute_force(spark, snapshot):
    assert_optimal_fee_terms(spark, snapshot)


def test_fee_schedule_fits_large_accounts_with_asymmetric_noise(spark, tmp_path):
    rng, trades = random.Random(2), []
    for account, surcharge in (("exact", 0), ("surcharged", 0.01), ("noisy", 1)):
        for _ in range(4000):
            value = round(rng.lognormvariate(10, 1), 2)
            fee = round(
                max(99, 0.0069 * value) * (1 + surcharge * (rng.random() < 0.3)), 2
            )
            trades.append(
                {
                    "account": account,
                    "transaction_type": BUY,
                    "amount": round(-value - fee, 2),
                    "fee": fee,
                }
            )
    assert_optimal_fee_terms(
        spark, write_snapshot(tmp_path, stg_transactions=staged(*trades))
    )


def test_fee_schedule_fits_zero_value_trades(spark, tmp_path):
    trades = [
        {"transaction_type": BUY, "amount": -fee, "fee": fee} for fee in (5, 9, 9) * 4
    ]
    assert_optimal_fee_terms(
        spark, write_snapshot(tmp_path, stg_transactions=staged(*trades))
    )


def test_injected_anomalies_are_flagged_with_reason(spark, tmp_path):
    rng = random.Random(4)

    def make_purchase(account: str, scale: int) -> dict:
        quantity = scale * rng.randrange(10, 40)
        return {
            "account": account,
            "transaction_type": BUY,
            "quantity": quantity,
            "price": 10,
            "fee": 9,
            "amount": -quantity * 10 - 9,
        }

    normal_rows = [
        make_purchase(account, scale)
        for account, scale in (("small", 1), ("large", 1000))
        for _ in range(100)
    ]
    normal_rows += [
        {"account": None},
        {"account": "new", "transaction_type": DEPOSIT, "amount": 500},
    ]
    # Deliberately corrupted transactions, one per anomaly signal.
    anomalies = {
        "amount_size": make_purchase("small", 1000),
        "amount_mismatch": make_purchase("small", 1) | {"price": 1000},
        "amount_sign": make_purchase("small", 1) | {"quantity": 20, "amount": 191},
        "quantity_sign": make_purchase("small", 1) | {"quantity": -20, "amount": -209},
        "fee_size": make_purchase("large", 1000)
        | {"quantity": 20_000, "fee": 9000, "amount": -209_000},
    }
    snapshot_dir = write_snapshot(
        tmp_path, stg_transactions=staged(*anomalies.values(), *normal_rows)
    )
    result = collect_rows(queries.flag_unusual_transactions(spark, snapshot_dir))
    assert len(result) == len(anomalies) + len(normal_rows)
    assert {
        row["stg_transaction_id"]: row["reason"] for row in result if row["is_flagged"]
    } == dict(enumerate(anomalies, 1))


def make_round_trip_trades(is_loss) -> list[dict]:
    trades = []
    for index in range(600):
        buy_date = date(2023, 1, 1) + timedelta(index)
        position = {"account": f"A{index % 6}", "isin": f"X{index % 7}"}
        trades.append(
            position
            | {
                "transaction_date": buy_date,
                "transaction_type": BUY,
                "quantity": 1,
                "amount": -100,
            }
        )
        proceeds = 90 if is_loss(index) else 110
        trades.append(
            position
            | {
                "transaction_date": buy_date + timedelta(2),
                "transaction_type": SELL,
                "quantity": -1,
                "amount": proceeds,
            }
        )
    return staged(
        *trades,
        {
            "transaction_date": "2025-01-01",
            "transaction_type": BUY,
            "isin": "new",
            "quantity": 1,
        },
    )


def compute_holdout_accuracy(spark, snapshot_dir: str) -> float:
    result = collect_rows(queries.predict_losing_trades(spark, snapshot_dir))
    assert [row["isin"] for row in result if row["role"] == "open"] == ["new"]
    test_rows = [row for row in result if row["role"] == "test"]
    assert max(
        row["transaction_date"] for row in result if row["role"] == "training"
    ) < min(row["transaction_date"] for row in test_rows)
    return sum(
        row["predicted_loss"] == row["ended_in_loss"] for row in test_rows
    ) / len(test_rows)


def test_loss_model_learns_account_loss_pattern(spark, tmp_path):
    rng = random.Random(6)
    snapshot_dir = write_snapshot(
        tmp_path,
        stg_transactions=make_round_trip_trades(
            lambda index: rng.random() < (0.9 if index % 2 else 0.1)
        ),
    )
    assert compute_holdout_accuracy(spark, snapshot_dir) > 0.8


def test_loss_model_shows_no_target_leakage_on_random_labels(spark, tmp_path):
    rng = random.Random(6)
    assert (
        compute_holdout_accuracy(
            spark,
            write_snapshot(
                tmp_path,
                stg_transactions=make_round_trip_trades(lambda _: rng.random() < 0.5),
            ),
        )
        < 0.62
    )


def test_loss_model_beats_base_rate_on_held_out_purchases(spark, sample):
    result = collect_rows(queries.predict_losing_trades(spark, sample))
    base_rate = np.mean(
        [row["ended_in_loss"] for row in result if row["role"] == "training"]
    )
    test_rows = [
        (row["ended_in_loss"], row["loss_probability"])
        for row in result
        if row["role"] == "test"
    ]
    labels, probabilities = np.array(test_rows).T

    def log_loss(probability) -> float:
        return -np.log(np.where(labels, probability, 1 - probability)).mean()

    assert log_loss(probabilities) < log_loss(base_rate)
