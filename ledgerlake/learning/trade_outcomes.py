"""Predict which purchases will end in a loss, using a model trained on closed round trips.

To avoid data leakage, features use only the purchase itself and data available at the end of the previous day, and
the model is trained only on round trips closed before a cutoff date. Purchases from that date on form the test set.
"""

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    date_add,
    date_from_unix_date,
    least,
    lit,
    log1p,
    percentile,
    tanh,
    try_divide,
    unix_date,
    when,
)

from ledgerlake.functions.names import BEAR, BULL, extract_leverage
from ledgerlake.operators.joins import null_safe_join, get_values_as_of
from ledgerlake.portfolio.holdings import POSITION_KEYS
from ledgerlake.portfolio.lots import summarize_round_trips, assign_round_trips
from ledgerlake.portfolio.prices import daily_prices
from ledgerlake.scratch import materialize
from ledgerlake.silver.dimensions import instruments_with_attributes
from ledgerlake.warehouse.store import Warehouse

log = logging.getLogger(__name__)

_TRAINING_SHARE = 0.75
# Additive smoothing: this pseudocount is added to both wins and losses, so a short history stays near even odds.
_PRIOR_ROUND_TRIPS = 2.0

# Grouping keys for each historical loss odds feature.
_LOSS_HISTORY_KEYS = {
    "account": ["account"],
    "instrument": ["isin"],
    "account_direction": ["account", "direction"],
    "asset_direction": ["asset", "direction"],
}


def _compute_historical_loss_odds(
    purchases: DataFrame, closed_trips: DataFrame, name: str, keys: list[str]
) -> DataFrame:
    """Compute the log odds of a loss per ``keys`` and purchase date, over round trips closed before that date."""
    window = Window.partitionBy(*keys).orderBy("known_from")
    losses, wins = (
        F.sum(column).over(window) + _PRIOR_ROUND_TRIPS for column in ("losses", "wins")
    )
    history = (
        closed_trips.groupBy(*keys, date_add("close_date", 1).alias("known_from"))
        .agg(
            count_if("ended_in_loss").alias("losses"),
            count_if(~col("ended_in_loss")).alias("wins"),
        )
        .select(*keys, "known_from", F.log(losses / wins).alias(f"{name}_loss_odds"))
    )
    return get_values_as_of(
        purchases, history, keys, "transaction_date", "known_from"
    ).drop("known_from")


def _compute_price_trends(purchases: DataFrame, staging: DataFrame) -> DataFrame:
    """Return the previous trading day's price and its ratio to the price before it, per ISIN and purchase date."""
    history = daily_prices(staging).select(
        "isin",
        date_add("transaction_date", 1).alias("known_from"),
        "average_price",
        "price_ratio",
    )
    return get_values_as_of(
        purchases, history, ["isin"], "transaction_date", "known_from"
    ).drop("known_from")


def _damped_price_change(ratio: Column) -> Column:
    """Bound the log return with tanh, so that a misplaced decimal point has no more effect than a large price move."""
    return tanh(F.log(ratio))


def _feature_columns() -> dict[str, Column]:
    trade_size = F.abs("amount").cast("double")
    return {
        f"{name}_loss_odds": col(f"{name}_loss_odds") for name in _LOSS_HISTORY_KEYS
    } | {
        "is_bull": col("direction") == BULL,
        "is_bear": col("direction") == BEAR,
        "log_leverage": log1p(extract_leverage(col("instrument_name"))),
        "log_size": log1p(trade_size),
        "log_units": log1p("change"),
        "fee_share": least(
            coalesce(try_divide(F.abs("fee"), trade_size), lit(0.0)), lit(0.1)
        ),
        "last_move": _damped_price_change(col("price_ratio")),
        "move_since": _damped_price_change(try_divide("price", "average_price")),
        "adds_to_position": col("position") != col("change"),
    }


def build_purchase_examples(staging: DataFrame, dimension: DataFrame) -> DataFrame:
    """Build each purchase's features and ``ended_in_loss`` label, which is null while its round trip is open."""
    instruments = instruments_with_attributes(dimension).select(
        "isin", "instrument_name", "asset", "direction"
    )
    trades = materialize(
        null_safe_join(
            assign_round_trips(staging, "fee", "price"), instruments, ["isin"]
        )
    )
    trips = summarize_round_trips(trades).filter(col("close_date").isNotNull())
    closed_trips = trips.select(
        *POSITION_KEYS,
        "trip_no",
        "close_date",
        (col("net_amount") < 0).alias("ended_in_loss"),
    )
    closed_trips = materialize(
        null_safe_join(closed_trips, instruments.drop("instrument_name"), ["isin"])
    )

    purchases = trades.filter(~col("is_sell"))
    examples = null_safe_join(
        purchases, closed_trips.drop("asset", "direction"), [*POSITION_KEYS, "trip_no"]
    )
    for name, keys in _LOSS_HISTORY_KEYS.items():
        examples = null_safe_join(
            examples,
            _compute_historical_loss_odds(purchases, closed_trips, name, keys),
            [*keys, "transaction_date"],
        )
    examples = null_safe_join(
        examples,
        _compute_price_trends(purchases, staging),
        ["isin", "transaction_date"],
    )
    features = (
        coalesce(value.cast("double"), lit(0.0)).alias(name)
        for name, value in _feature_columns().items()
    )
    return materialize(
        examples.select(
            "stg_transaction_id",
            *POSITION_KEYS,
            "transaction_date",
            "close_date",
            "ended_in_loss",
            *features,
        )
    )


def _with_train_test_split(examples: DataFrame) -> DataFrame:
    purchase_date = col("transaction_date")
    outcome = col("ended_in_loss")
    cutoff_epoch_day = percentile(
        when(outcome.isNotNull(), unix_date(purchase_date)), _TRAINING_SHARE
    )
    cutoff_date = date_from_unix_date(
        lit(examples.agg(cutoff_epoch_day.cast("int")).first()[0]).cast("int")
    )
    role = (
        when(outcome.isNull(), "open")
        .when(col("close_date") < cutoff_date, "training")
        .when(purchase_date >= cutoff_date, "test")
        .otherwise("unused")
    )
    return examples.withColumns({"role": role, "label": outcome.cast("double")})


def _train(training: DataFrame, model_folder: str) -> PipelineModel:
    stages = [
        VectorAssembler(inputCols=list(_feature_columns()), outputCol="features"),
        LogisticRegression(regParam=0.01, maxIter=25, tol=1e-4),
    ]
    Pipeline(stages=stages).fit(training).save(model_folder)
    return PipelineModel.load(model_folder)


def _report_quality(warehouse: Warehouse, test_predictions: DataFrame) -> None:
    """Store and log the test set's ROC AUC, accuracy and base rate of losses."""
    roc_auc = BinaryClassificationEvaluator().evaluate(test_predictions)
    metrics = test_predictions.agg(
        F.count("*").alias("test_purchases"),
        avg("label").alias("loss_share"),
        avg((col("prediction") == col("label")).cast("int")).alias("accuracy"),
        lit(roc_auc).alias("area_under_roc"),
    )
    log.info(
        "On later purchases: %s",
        warehouse.store("ops.trade_outcome_quality", metrics).first().asDict(),
    )


def predict_loss_probabilities(examples: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Train on a time-based split, store the model and its metrics, and predict each purchase's ``loss_probability``.

    ``role`` is 'training', 'test' for closed purchases made on or after the cutoff date, 'open' where the outcome is
    not yet known, and 'unused' for purchases that were still open on the cutoff date.
    """
    examples = _with_train_test_split(examples)
    training = examples.filter(col("role") == "training")
    count, losses = training.agg(F.count("*"), count_if("ended_in_loss")).first()
    if 0 < losses < count:
        examples = _train(
            training, warehouse.new_model_folder("trade_outcomes")
        ).transform(examples)
        _report_quality(warehouse, examples.filter(col("role") == "test"))
        probability = vector_to_array(col("probability"))[1]
    else:
        log.warning(
            "The %d closed purchases do not show both outcomes, so all get the same probability",
            count,
        )
        probability = lit(
            (losses + _PRIOR_ROUND_TRIPS) / (count + 2 * _PRIOR_ROUND_TRIPS)
        )
    return examples.select(
        "stg_transaction_id",
        *POSITION_KEYS,
        "transaction_date",
        probability.alias("loss_probability"),
        (probability > 0.5).alias("predicted_loss"),
        "ended_in_loss",
        "role",
    )
