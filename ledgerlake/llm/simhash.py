"""Near-duplicate clustering with SimHash, using an anchor-point similarity join to find close fingerprints.

The anchors are the codewords of a covering code of radius 1, so every fingerprint has a *home* anchor within Hamming
distance 1. Each distinct fingerprint is replicated to every anchor within that radius plus the distance threshold, and
compared with the fingerprints whose home is that anchor. The triangle inequality guarantees that no matching pair is
missed (Afrati et al., "Fuzzy Joins Using MapReduce", 2012).

The code consists of the 64-bit words whose XOR fold is a Hamming codeword. Folding never increases distance, so anchors
with the same fold can share a join key. With 5 parity bits there are 2^26 keys, and threshold 2 needs 156 replicas per
fingerprint. With 6 there are 2^57 keys and 652 replicas, which pays off from about 10^10 fingerprints. Both find the
same pairs, so the default is whichever is cheaper for the number of fingerprints.

Fingerprints are deduplicated first, so large groups of exact duplicates add no cost to the similarity join.
"""

from functools import partial, reduce
from itertools import combinations
from math import comb
from operator import add, xor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    broadcast,
    coalesce,
    col,
    count,
    lit,
    shiftrightunsigned,
)

from ledgerlake.llm.batches import computed
from ledgerlake.llm.documents import document_key, replicate_documents, utf8
from ledgerlake.llm.shingles import shingle_hashes
from ledgerlake.operators.components import connected_components
from ledgerlake.operators.joins import null_safe_join
from ledgerlake.scratch import materialize, materialize_with_metrics
from ledgerlake.session import shuffle_partitions

COVERING_RADIUS = 1
# Assumed cost of shuffling one replica, measured in fingerprint comparisons.
_REPLICA_COST = 30


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    votes = np.zeros((len(texts), 64), np.int64)
    for row, text in enumerate(texts.to_pylist()):
        for hashes in shingle_hashes(text, shingle_words):
            bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(
                -1, 64
            )
            votes[row] += 2 * bits.sum(axis=0, dtype=np.int32) - len(hashes)
    return pa.array(np.packbits(votes > 0, bitorder="little").view(np.int64))


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Return the 64-bit SimHash fingerprint as a long, or 0 if the text is null or has no words.

    A bit is set if it is set in more than half of the text's shingle hashes.
    """
    return computed(
        partial(_compute_fingerprints, shingle_words=shingle_words), "long", utf8(text)
    )


def _xor_fold(fingerprint: Column, code_length: int) -> Column:
    shifted = (
        shiftrightunsigned(fingerprint, shift) for shift in range(0, 64, code_length)
    )
    return reduce(Column.bitwiseXOR, shifted).bitwiseAND((1 << code_length) - 1)


def _syndrome(word: Column, code_length: int) -> Column:
    """Return the Hamming syndrome: the XOR of the 1-based positions of the set bits, which is 0 for codewords."""
    masks = [
        sum(1 << i for i in range(code_length) if (i + 1) >> bit & 1)
        for bit in range(code_length.bit_length())
    ]
    return reduce(
        add,
        (
            bit_count(word.bitwiseAND(mask)) % 2 * (1 << bit)
            for bit, mask in enumerate(masks)
        ),
    )


def _bit_flip_masks(spark: SparkSession, code_length: int, radius: int) -> DataFrame:
    """Return every XOR mask of up to ``radius`` bits, with the syndrome of the words it maps to an anchor."""
    bit_sets = [
        bits
        for size in range(radius + 1)
        for bits in combinations(range(1, code_length + 1), size)
    ]
    columns = {
        "flip": pa.array(
            [sum(1 << (position - 1) for position in bits) for bits in bit_sets],
            pa.int64(),
        ),
        "syndrome": pa.array([reduce(xor, bits, 0) for bits in bit_sets], pa.int32()),
    }
    return spark.createDataFrame(pa.table(columns))


def find_nearby_anchors(
    fingerprints: DataFrame, radius: int, parity_bits: int
) -> DataFrame:
    """Return an (``anchor``, ``fingerprint``) row for every anchor within ``radius`` bits of each fingerprint."""
    code_length = (1 << parity_bits) - 1
    folded = fingerprints.select(
        "fingerprint", _xor_fold(col("fingerprint"), code_length).alias("word")
    )
    # Safe to broadcast: the size depends only on the parameters, not on the data.
    flip_masks = broadcast(
        _bit_flip_masks(fingerprints.sparkSession, code_length, radius)
    )
    replicas = folded.withColumn("syndrome", _syndrome(col("word"), code_length)).join(
        flip_masks, "syndrome"
    )
    return replicas.select(
        col("word").bitwiseXOR(col("flip")).alias("anchor"), "fingerprint"
    )


def choose_parity_bits(fingerprint_count: int, max_distance: int) -> int:
    """Return 5 or 6 parity bits, whichever has the lower estimated cost.

    The longer code needs more replicas, but keeps the comparisons per anchor from growing with the corpus.
    """

    def estimate_cost(parity_bits: int) -> float:
        code_length = (1 << parity_bits) - 1
        replicas = sum(
            comb(code_length, k) for k in range(COVERING_RADIUS + max_distance + 1)
        ) / (code_length + 1)
        return replicas * (
            _REPLICA_COST + fingerprint_count / 2 ** (code_length - parity_bits)
        )

    return min((5, 6), key=estimate_cost)


def find_near_duplicate_pairs(
    fingerprints: DataFrame, max_distance: int, parity_bits: int = 5
) -> DataFrame:
    """Return each (``fingerprint``, ``other``) pair within ``max_distance`` bits once. The input must be distinct."""
    if not 2 <= parity_bits <= 6:
        raise ValueError("parity_bits must be between 2 and 6")
    partitioned = fingerprints.repartition(
        shuffle_partitions(fingerprints.sparkSession), "fingerprint"
    )
    build_df = find_nearby_anchors(
        partitioned, COVERING_RADIUS, parity_bits
    ).withColumnRenamed("fingerprint", "other")
    probe_df = find_nearby_anchors(
        partitioned, COVERING_RADIUS + max_distance, parity_bits
    )
    is_within_distance = (
        bit_count(col("fingerprint").bitwiseXOR(col("other"))) <= max_distance
    )
    candidates = probe_df.join(build_df.hint("shuffle_hash"), "anchor")
    return candidates.filter(
        (col("fingerprint") < col("other")) & is_within_distance
    ).drop("anchor")


def _cluster_fingerprints(
    docs: DataFrame, shingle_words: int, max_distance: int, parity_bits: int | None
) -> tuple[DataFrame, DataFrame]:
    """Fingerprint the documents and cluster the fingerprints into connected components.

    Return two DataFrames: each document's ``key`` and ``fingerprint``, and each distinct fingerprint with its minimum
    key (``node``) and its component's ``root``.
    """
    hashed = materialize(
        docs.select(
            document_key().alias("key"),
            simhash("text", shingle_words).alias("fingerprint"),
        )
    )
    nodes, metrics = materialize_with_metrics(
        hashed.groupBy("fingerprint").agg(F.min("key").alias("node")), count=count("*")
    )
    parity_bits = (
        choose_parity_bits(metrics["count"], max_distance)
        if parity_bits is None
        else parity_bits
    )
    pairs = find_near_duplicate_pairs(
        nodes.select("fingerprint"), max_distance, parity_bits
    )
    edges = pairs.join(nodes, "fingerprint").join(
        nodes.toDF("other", "other_node"), "other"
    )
    return hashed, nodes.join(
        connected_components(edges.select("node", "other_node")), "node", "left"
    )


def simhash_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    parity_bits: int | None = None,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the minimum id in its connected component.

    Fingerprints are connected if they differ in at most ``max_distance`` bits. Null, empty and blank texts have
    fingerprint 0 and are matched like any other. Texts are never truncated, and duplicate rows are preserved. Rows with
    a null id are matched too, but ``component_id`` is null only if the component has no other id. Empty input gives
    empty output, and extra columns are ignored.
    """
    hashed, clusters = _cluster_fingerprints(
        docs, shingle_words, max_distance, parity_bits
    )
    components = clusters.select(
        "fingerprint", coalesce("root", "node")["doc_id"].alias("component_id")
    )
    return null_safe_join(
        hashed.select("key.doc_id", "fingerprint"), components, ["fingerprint"]
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    parity_bits: int | None = None,
) -> DataFrame:
    """Keep one copy of the lowest-keyed document in each ``simhash_groups`` component, with all columns unchanged."""
    _, clusters = _cluster_fingerprints(docs, shingle_words, max_distance, parity_bits)
    root_keys = clusters.filter(col("root").isNull()).select(
        col("node").alias("key"), lit(1).alias("copies")
    )
    return replicate_documents(docs, document_key(), root_keys)
