"""Predict an instrument's asset class with a classifier trained on manually labelled names."""

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    avg,
    col,
    concat,
    flatten,
    greatest,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    sequence,
    substr,
    transform,
    upper,
)

from ledgerlake.functions.bookings import drop_nulls
from ledgerlake.warehouse.store import Warehouse

log = logging.getLogger(__name__)

_HOLDOUT_MODULUS = 5
_NUM_FEATURES = 1 << 14
_NGRAM_LENGTH = 4


def split_labels(labels: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Drop incomplete labels and split the rest into training and holdout sets."""
    valid_labels = drop_nulls(labels, "instrument_name", "asset_class")
    is_holdout = col("label_id") % _HOLDOUT_MODULUS == 0
    return valid_labels.filter(~is_holdout), valid_labels.filter(is_holdout)


def _with_terms(names: DataFrame) -> DataFrame:
    """Add ``terms``: the name's words plus their character n-grams, which are robust to typos and compound words."""

    def char_ngrams(word: Column) -> Column:
        padded = concat(lit("<"), word, lit(">"))
        starts = sequence(lit(1), greatest(length(padded) - _NGRAM_LENGTH + 1, lit(1)))
        return transform(
            starts, lambda start: substr(padded, start, lit(_NGRAM_LENGTH))
        )

    words = regexp_extract_all(
        regexp_replace(upper("instrument_name"), "[0-9]+", "0"),
        lit(r"[\p{L}\p{M}0]+"),
        0,
    )
    return names.withColumn(
        "terms", concat(words, flatten(transform(words, char_ngrams)))
    )


def train(training: DataFrame, model_folder: str) -> PipelineModel | None:
    """Fit and save a multinomial logistic regression. Return the reloaded model, or None if ``training`` is empty."""
    if training.isEmpty():
        return None
    indexer = StringIndexer(
        inputCol="asset_class", outputCol="label", stringOrderType="alphabetAsc"
    ).fit(training)
    stages = [
        HashingTF(
            inputCol="terms",
            outputCol="features",
            numFeatures=_NUM_FEATURES,
            binary=True,
        ),
        LogisticRegression(
            family="multinomial",
            regParam=0.003,
            standardization=False,
            maxIter=30,
            tol=1e-4,
        ),
        IndexToString(
            inputCol="prediction", outputCol="predicted_class", labels=indexer.labels
        ),
    ]
    Pipeline(stages=stages).fit(indexer.transform(_with_terms(training))).save(
        model_folder
    )
    return PipelineModel.load(model_folder)


def predict(model: PipelineModel | None, names: DataFrame) -> DataFrame:
    """Add the most likely ``predicted_class`` and its probability as ``confidence``. Both are null without a model."""
    if model is None:
        return names.withColumns(
            {
                "predicted_class": lit(None).cast("string"),
                "confidence": lit(None).cast("double"),
            }
        )
    confidence = array_max(vector_to_array(col("probability")))
    return model.transform(_with_terms(names)).select(
        *names.columns, "predicted_class", confidence.alias("confidence")
    )


def report_accuracy(
    warehouse: Warehouse, model: PipelineModel | None, holdout: DataFrame
) -> float | None:
    """Store, log and return the model's accuracy on the holdout set."""
    is_correct = (col("predicted_class") == col("asset_class")).cast("int")
    metrics = predict(model, holdout).agg(
        F.count("*").alias("held_out_labels"), avg(is_correct).alias("accuracy")
    )
    count, accuracy = warehouse.store("ops.asset_class_accuracy", metrics).first()
    log.info("Accuracy on %d held-out labels: %s", count, accuracy)
    return accuracy
