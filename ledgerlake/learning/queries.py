"""Queries that fit models to a snapshot and save them with its results."""

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.functions.bookings import drop_nulls
from ledgerlake.instruments.classification import count_trades_by_name
from ledgerlake.learning import (
    anomalies,
    asset_class,
    fee_schedule,
    trade_outcomes,
    trading_styles,
)
from ledgerlake.sources.snapshot import Snapshot


def learn_asset_class(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the asset class of every labelled or traded name, and store the holdout accuracy."""
    snapshot = Snapshot(spark, folder)
    training, holdout = asset_class.split_labels(snapshot.labels)
    model = asset_class.train(
        training, snapshot.results.new_model_folder("asset_class")
    )
    asset_class.report_accuracy(snapshot.results, model, holdout)
    labelled_names = (
        drop_nulls(snapshot.labels, "instrument_name")
        .select("instrument_name")
        .distinct()
    )
    return asset_class.predict(
        model,
        count_trades_by_name(snapshot.staging)
        .join(labelled_names, "instrument_name", "full")
        .fillna(0),
    )


def cluster_trading_styles(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster accounts into four trading styles, and store each cluster's size and feature means."""
    snapshot = Snapshot(spark, folder)
    clustered = trading_styles.cluster_accounts(
        trading_styles.build_account_features(snapshot.staging)
    )
    snapshot.results.store(
        "gold.trading_styles", trading_styles.summarise_clusters(clustered)
    )
    return clustered


def fit_fee_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each account's minimum fee and commission rate."""
    return fee_schedule.estimate_fee_schedules(Snapshot(spark, folder).staging)


def flag_unusual_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Return an anomaly score and reason for each booking."""
    return anomalies.score_bookings(Snapshot(spark, folder).staging)


def predict_losing_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each purchase ends in a loss, and store test metrics for later purchases."""
    snapshot = Snapshot(spark, folder)
    examples = trade_outcomes.build_purchase_examples(
        snapshot.staging, snapshot.instruments
    )
    return trade_outcomes.predict_loss_probabilities(examples, snapshot.results)
