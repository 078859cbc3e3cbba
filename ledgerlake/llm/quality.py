"""Compression-based text quality scoring.

One Zstandard dictionary is trained on good text and another on bad text. Text that resembles the good examples
compresses better with the first. The per-byte difference in compressed size is converted to a probability by logistic
calibration (Platt, "Probabilistic Outputs for Support Vector Machines", 1999).

Texts are compressed in short chunks because, in a long chunk, back-references to the text itself soon outweigh any
dictionary. A highly repetitive chunk needs no dictionary, which makes its size difference uninformative, so the
compression ratio without a dictionary is used as a second feature. Calibration is fitted on out-of-fold features.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from heapq import nsmallest

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, pmod, xxhash64

from ledgerlake.llm.batches import computed
from ledgerlake.llm.documents import seeded_sample, utf8
from ledgerlake.scratch import materialize, temporary_tables

CHUNK_BYTES = 256
_COMPRESSION_LEVEL = 3
_FRAME_OVERHEAD_BYTES = 5
# Maximum training chunks sampled from across each text, so that long texts do not dominate the dictionaries.
_TRAINING_CHUNKS = 16
# Smoothing prior: treat each text as having this many extra neutral bytes to avoid overconfident scores on short texts.
_PRIOR_BYTES = 256
_PRIOR_RATIO = 0.6


@dataclass(frozen=True)
class CompressionDictionaries:
    good: bytes
    bad: bytes


@dataclass(frozen=True)
class QualityModel:
    """A fitted model. ``weights`` holds the intercept and the size difference and log compression ratio coefficients."""

    dictionaries: CompressionDictionaries
    weights: tuple[float, ...]


def _iter_chunks(text: bytes) -> Iterator[bytes]:
    return (
        text[start : start + CHUNK_BYTES] for start in range(0, len(text), CHUNK_BYTES)
    )


def _compressed_sizes(texts: list[bytes], dictionary: bytes) -> np.ndarray:
    parameters = zstandard.ZstdCompressionParameters.from_level(
        _COMPRESSION_LEVEL,
        source_size=CHUNK_BYTES,
        dict_size=len(dictionary),
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
    )
    zstd_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    compress = zstandard.ZstdCompressor(
        dict_data=zstd_dict, compression_params=parameters
    ).compress
    return np.array(
        [
            sum(
                len(compress(chunk)) - _FRAME_OVERHEAD_BYTES
                for chunk in _iter_chunks(text)
            )
            for text in texts
        ],
        float,
    )


def _compute_features(
    texts: list[bytes], dictionaries: CompressionDictionaries
) -> np.ndarray:
    good_sizes, bad_sizes, baseline_sizes = (
        _compressed_sizes(texts, d) for d in (dictionaries.good, dictionaries.bad, b"")
    )
    lengths = np.array([len(text) for text in texts]) + _PRIOR_BYTES
    return np.column_stack(
        [
            (bad_sizes - good_sizes) / lengths,
            np.log((baseline_sizes + _PRIOR_BYTES * _PRIOR_RATIO) / lengths),
        ]
    )


def _compute_out_of_fold_features(
    texts: pa.Array, folds: pa.Array, without_fold: list[CompressionDictionaries]
) -> pa.Array:
    features = np.zeros((len(texts), 2))
    for fold, dictionaries in enumerate(without_fold):
        indices = np.flatnonzero(folds.to_numpy() == fold)
        features[indices] = _compute_features(
            texts.take(indices).to_pylist(), dictionaries
        )
    return pa.array(features.tolist())


def _select_training_chunks(texts: pa.Array) -> pa.Array:
    sampled_chunks = [
        nsmallest(_TRAINING_CHUNKS, _iter_chunks(text), key=zlib.crc32)
        for text in texts.to_pylist()
    ]
    return pa.array(sampled_chunks, pa.list_(pa.binary()))


def _train_dictionary(chunks: list[bytes], size: int) -> bytes:
    """Train a dictionary, falling back to the concatenated chunks if there are too few to train on."""
    try:
        size = min(size, sum(map(len, chunks)) // 2)
        return zstandard.train_dictionary(
            size, chunks, k=64, d=6, level=_COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        return b"".join(chunks)


def _predict_probabilities(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return (1 + np.tanh((weights[0] + features @ weights[1:]) / 2)) / 2


def _fit_calibration(features: np.ndarray, is_good: np.ndarray) -> tuple[float, ...]:
    """Fit logistic regression by Newton's method. Label smoothing and a small ridge keep weights finite for any labels."""
    targets = np.where(
        is_good, (is_good.sum() + 1) / (is_good.sum() + 2), 1 / ((~is_good).sum() + 2)
    )
    design_matrix = np.column_stack([np.ones(len(features)), features])
    ridge = 1e-4 * np.eye(design_matrix.shape[1])

    def loss(weights: np.ndarray) -> float:
        logits = design_matrix @ weights
        return (
            np.logaddexp(0, logits) - targets * logits
        ).sum() + weights @ ridge @ weights / 2

    weights = np.zeros(design_matrix.shape[1])
    for _ in range(100):
        probabilities = _predict_probabilities(features, weights)
        hessian = (
            design_matrix.T * (probabilities * (1 - probabilities)) @ design_matrix
            + ridge
        )
        step = np.linalg.solve(
            hessian, design_matrix.T @ (probabilities - targets) + ridge @ weights
        )
        weights = min((weights - step / 2**halvings for halvings in range(8)), key=loss)
        if np.abs(step).max() < 1e-6:
            break
    return tuple(weights.tolist())


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 8000,
    dictionary_bytes: int = 1 << 19,
    seed: int = 1,
) -> QualityModel:
    """Fit a model on ``docs`` joined to ``labels`` on ``doc_id``, where ``quality`` is 1 (good) or 0 (bad).

    Training uses a seeded sample of at most ``max_documents`` labelled ids and collects at most 4 KB of each to the
    driver. Null ids and labels are ignored. An id with multiple labels or texts is deduplicated to the minimum of each.
    With no labels every score is 0.5, and with a single class every score is biased towards that class.
    """
    valid_labels = labels.select("doc_id", "quality").filter(col("quality").isin(0, 1))
    sampled_ids = broadcast(seeded_sample(valid_labels, "doc_id", max_documents, seed))
    sampled_labels = (
        valid_labels.join(sampled_ids, "doc_id")
        .groupBy("doc_id")
        .agg((F.min("quality") == 1).alias("is_good"))
    )
    texts = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    texts = texts.groupBy("doc_id", "is_good").agg(F.min(utf8("text")).alias("text"))

    with temporary_tables(docs.sparkSession):
        examples = materialize(texts.withColumn("fold", pmod(xxhash64("text"), 2)))
        chunks = computed(_select_training_chunks, "array<binary>", col("text")).alias(
            "chunks"
        )
        training_rows = sorted(
            examples.select("doc_id", "is_good", "fold", chunks).collect()
        )

        def train_dictionaries(*folds: int) -> CompressionDictionaries:
            def train_for_label(is_good: bool) -> bytes:
                rows = (
                    row
                    for row in training_rows
                    if row.is_good == is_good and row.fold in folds
                )
                return _train_dictionary(
                    [bytes(chunk) for row in rows for chunk in row.chunks],
                    dictionary_bytes,
                )

            return CompressionDictionaries(
                good=train_for_label(True), bad=train_for_label(False)
            )

        extract_features = partial(
            _compute_out_of_fold_features,
            without_fold=[train_dictionaries(1), train_dictionaries(0)],
        )
        features = computed(
            extract_features, "array<double>", col("text"), col("fold")
        ).alias("features")
        feature_rows = sorted(examples.select("doc_id", "is_good", features).collect())

    weights = _fit_calibration(
        np.reshape([row.features for row in feature_rows], (-1, 2)),
        np.array([row.is_good for row in feature_rows], bool),
    )
    return QualityModel(train_dictionaries(0, 1), weights)


def _score_batch(texts: pa.Array, model: QualityModel) -> pa.Array:
    return pa.array(
        _predict_probabilities(
            _compute_features(texts.to_pylist(), model.dictionaries),
            np.array(model.weights),
        )
    )


def quality_score(text: Column | str, model: QualityModel) -> Column:
    """Return the probability that a text is good, based only on its full content.

    Identical texts get the same score. Null and empty texts score as if both dictionaries compressed them equally well.
    """
    return computed(partial(_score_batch, model=model), "double", utf8(text))
