"""Cluster accounts by trading behaviour."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_distinct,
    count_if,
    lit,
    log,
    stddev_pop,
    struct,
    upper,
)

from ledgerlake.functions.bookings import filter_trades
from ledgerlake.functions.names import BEAR, BULL
from ledgerlake.scratch import materialize

FEATURES = ("log_trades", "leveraged_share", "trades_per_day")

_RESTARTS = 8
# Stop restarting once no cluster is empty and the within-cluster variance is at most this share of the total.
_EARLY_STOP_THRESHOLD = 0.5


def build_account_features(staging: DataFrame) -> DataFrame:
    """Compute each account's log trade count, share of bull and bear certificate trades, and trades per active day."""
    is_leveraged = upper("instrument_name").rlike(rf"\A(?:{BULL}|{BEAR}) ")
    return (
        filter_trades(staging, "account", "transaction_date")
        .groupBy("account")
        .agg(
            log(F.count("*")).alias("log_trades"),
            (count_if(is_leveraged) / F.count("*")).alias("leveraged_share"),
            (F.count("*") / count_distinct("transaction_date")).alias("trades_per_day"),
        )
    )


def cluster_accounts(features: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Add ``cluster_no`` by running k-means to convergence on the standardised features.

    K-means can reach a poor local optimum or leave a cluster empty, so such runs are restarted and the best is kept.
    """
    features = materialize(features)
    count, *moments = features.agg(
        F.count("*"), *(struct(avg(name), stddev_pop(name)) for name in FEATURES)
    ).first()
    scaled_cols = {
        f"standard_{name}": (col(name) - mean) / stddev
        for name, (mean, stddev) in zip(FEATURES, moments)
        if stddev
    }
    if not scaled_cols:
        return features.withColumn("cluster_no", lit(0))

    points = VectorAssembler(inputCols=list(scaled_cols), outputCol="point").transform(
        features.withColumns(scaled_cols)
    )
    fits = []
    for seed in range(_RESTARTS):
        model = KMeans(
            k=num_clusters,
            featuresCol="point",
            predictionCol="cluster_no",
            seed=seed,
            initSteps=3,
            maxIter=300,
            tol=0,
        ).fit(points)
        num_empty = num_clusters - sum(size > 0 for size in model.summary.clusterSizes)
        unexplained_variance = model.summary.trainingCost / (count * len(scaled_cols))
        fits.append((num_empty, unexplained_variance, seed, model))
        if not num_empty and unexplained_variance <= _EARLY_STOP_THRESHOLD:
            break
    return min(fits)[-1].transform(points).select(*features.columns, "cluster_no")


def summarise_clusters(clustered: DataFrame) -> DataFrame:
    """Return each cluster's size and feature means."""
    return clustered.groupBy("cluster_no").agg(
        F.count("*").alias("account_count"),
        *(avg(name).alias(name) for name in FEATURES),
    )
