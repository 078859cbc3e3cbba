"""MinHash signatures and near-duplicate clustering with locality-sensitive hashing (LSH).

A signature holds the minimum hash of a text's shingles under each of many permutations. The fraction of positions at
which two signatures match estimates the Jaccard similarity of their shingle sets. Texts that match on an entire band
share a bucket, and are connected by an edge if their exact similarity meets the threshold.

A bucket's candidate pairs are never materialized. Exact duplicates are collapsed first. Each member is then verified
against its bucket's first member, which resolves a group of near duplicates in linear time. Only if a bucket still
spans several clusters are the members outside its largest cluster compared with the others, in tiles of bounded size.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    array_union,
    coalesce,
    col,
    count,
    explode,
    floor,
    inline,
    length,
    lit,
    pmod,
    sequence,
    sha2,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)
from xxhash import xxh64_intdigest

from ledgerlake.llm.batches import computed, group_bounds, rebatch_by_group
from ledgerlake.llm.documents import document_key, utf8
from ledgerlake.llm.shingles import combined_word_hashes
from ledgerlake.operators.components import connected_components
from ledgerlake.operators.joins import null_safe_join
from ledgerlake.scratch import materialize

_TILE_KEYS = ["group", "probe_block", "member_block"]
_SHINGLE_BATCH_SIZE = 2048


@dataclass(frozen=True)
class MinHash:
    """MinHash and LSH parameters.

    With the defaults, a pair shares a band with probability 0.998 at similarity 0.8, and 0.99995 at similarity 0.85.
    ``tile_bytes`` is the approximate limit on the text size of each side of a comparison.
    """

    permutations: int = 128
    band_rows: int = 6
    shingle_words: int = 5
    threshold: float = 0.8
    seed: int = 1
    tile_bytes: int = 1 << 19


def _compute_min_hashes(texts: pa.Array, scheme: MinHash) -> np.ndarray:
    """Compute signatures with permutations x -> ax + b modulo 2^32 for odd a (the universal multiply-add-shift family)."""
    coefficients = [
        xxh64_intdigest(str(i).encode(), scheme.seed)
        for i in range(2 * scheme.permutations)
    ]
    factors, offsets = (
        np.array(coefficients, np.uint64).astype(np.uint32).reshape(2, -1, 1)
    )
    factors |= np.uint32(1)
    encoded = texts.dictionary_encode()
    min_hashes = np.full(
        (len(encoded.dictionary), scheme.permutations),
        np.iinfo(np.uint32).max,
        np.uint32,
    )
    for row, text in zip(min_hashes, encoded.dictionary.to_pylist()):
        for hashes in combined_word_hashes(text, scheme.shingle_words):
            for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
                permuted = factors * hashes[start : start + _SHINGLE_BATCH_SIZE].astype(
                    np.uint32
                )
                permuted += offsets
                np.minimum(row, permuted.min(axis=1), out=row)
    return min_hashes[encoded.indices.to_numpy()]


def _compute_signatures(texts: pa.Array, scheme: MinHash) -> pa.Array:
    values = _compute_min_hashes(texts, scheme).view(np.int32).ravel()
    return pa.ListArray.from_arrays(
        np.arange(0, len(values) + 1, scheme.permutations), values
    )


def signature(text: Column | str, scheme: MinHash = MinHash()) -> Column:
    """Return the MinHash signature of the full text, one int per permutation. Null, empty and blank texts give all -1."""
    return computed(
        partial(_compute_signatures, scheme=scheme), "array<int>", utf8(text)
    )


def estimate_similarity(signature_a: Column, signature_b: Column) -> Column:
    """Estimate Jaccard similarity as the fraction of positions at which two signatures match."""
    return F.size(
        array_remove(
            zip_with(signature_a, signature_b, lambda left, right: left == right), False
        )
    ) / F.size(signature_a)


def _compare_batch(*columns: pa.Array, scheme: MinHash) -> pa.Array:
    min_hashes = _compute_min_hashes(pa.concat_arrays(columns), scheme).reshape(
        len(columns), -1, scheme.permutations
    )
    by_row = min_hashes.swapaxes(0, 1)
    fingerprints = [
        values.tobytes().hex()
        for values in by_row.astype(">u4").reshape(-1, scheme.permutations)
    ]
    results = pa.record_batch(
        {
            "fingerprint": fingerprints,
            "likeness": (by_row == by_row[:, :1]).mean(axis=2).ravel(),
        }
    )
    return pa.ListArray.from_arrays(
        np.arange(0, len(results) + 1, len(columns)), results.to_struct_array()
    )


def compare_texts(texts: Sequence[Column | str], scheme: MinHash = MinHash()) -> Column:
    """Compare each of a row's ``texts``, such as its revisions, with the first.

    Returns a ``fingerprint`` and an estimated similarity (``likeness``) per text. The fingerprint is the hex-encoded
    ``signature``, eight digits per value, so null and empty texts match. A text repeated within a batch, in any of the
    columns, is hashed only once.
    """
    return_type = "array<struct<fingerprint string, likeness double>>"
    return computed(
        partial(_compare_batch, scheme=scheme), return_type, *map(utf8, texts)
    )


def _shingle_set(text: bytes, shingle_words: int) -> np.ndarray:
    """Return the distinct shingle hashes. Texts without words get a sentinel shingle so that they match each other."""
    return np.unique(
        np.concatenate(
            [*combined_word_hashes(text, shingle_words)] or [np.zeros(1, np.uint64)]
        )
    )


def _find_spanning_edges(
    tile: pa.RecordBatch, scheme: MinHash
) -> Iterator[tuple[int, int]]:
    """Yield pairs of row indices that form a spanning forest over the similar texts in a tile."""
    shingle_sets = [
        _shingle_set(text, scheme.shingle_words) for text in tile["text"].to_pylist()
    ]
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    starts = np.cumsum(sizes) - sizes
    unique_shingles, shingle_ids = np.unique(
        np.concatenate(shingle_sets), return_inverse=True
    )
    component_ids = np.arange(len(shingle_sets))
    for probe in np.flatnonzero(tile["is_probe"]):
        is_in_probe = np.zeros(len(unique_shingles), bool)
        is_in_probe[shingle_ids[starts[probe] : starts[probe] + sizes[probe]]] = True
        intersection_sizes = np.add.reduceat(
            is_in_probe[shingle_ids], starts, dtype=np.int64
        )
        is_similar = (
            intersection_sizes / (sizes + sizes[probe] - intersection_sizes)
            >= scheme.threshold
        )
        for member in np.flatnonzero(
            is_similar & (component_ids != component_ids[probe])
        ):
            if component_ids[member] != component_ids[probe]:
                component_ids[component_ids == component_ids[member]] = component_ids[
                    probe
                ]
                yield probe, member


def _find_tile_edges(
    batches: Iterable[pa.RecordBatch], scheme: MinHash
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_group(batches, _TILE_KEYS):
        edges = [
            (start + probe, start + member)
            for start, end in pairwise(group_bounds(batch, _TILE_KEYS))
            for probe, member in _find_spanning_edges(batch[start:end], scheme)
        ]
        if edges:
            yield pa.record_batch(
                [batch["node"].take(list(rows)) for rows in zip(*edges)],
                ["node", "other"],
            )


def _build_verified_edges(
    members: DataFrame, texts: DataFrame, scheme: MinHash
) -> DataFrame:
    """Return edges that connect each ``is_probe`` member to all similar members of its ``group``."""

    def count_blocks(size: Column) -> Column:
        return floor(F.sum(size) / scheme.tile_bytes) + 1

    def assign_block(count_col: str) -> Column:
        return pmod(xxhash64("node"), col(count_col))

    def list_blocks(count_col: str) -> Column:
        return sequence(lit(0), col(count_col) - 1)

    def make_tile(probe_block: Column, member_block: Column) -> Column:
        return struct(
            probe_block.alias("probe_block"), member_block.alias("member_block")
        )

    block_counts = members.groupBy("group").agg(
        count_blocks(when(col("is_probe"), col("size"))).alias("probe_blocks"),
        count_blocks(col("size")).alias("member_blocks"),
    )
    member_tiles = transform(
        list_blocks("probe_blocks"),
        lambda block: make_tile(block, assign_block("member_blocks")),
    )
    probe_tiles = transform(
        list_blocks("member_blocks"),
        lambda block: make_tile(assign_block("probe_blocks"), block),
    )
    tiles = when(col("is_probe"), array_union(member_tiles, probe_tiles)).otherwise(
        member_tiles
    )
    exploded = (
        null_safe_join(members, block_counts, ["group"])
        .join(texts, "node")
        .select("*", inline(tiles))
    )
    is_tile_probe = col("is_probe") & (
        col("probe_block") == assign_block("probe_blocks")
    )
    tile_rows = exploded.select(
        *_TILE_KEYS, "node", "text", is_tile_probe.alias("is_probe")
    )
    edge_schema = texts.select("node", col("node").alias("other")).schema
    # Use a total ordering so that a retried task produces the same edges.
    sorted_rows = tile_rows.repartition(*_TILE_KEYS).sortWithinPartitions(
        *_TILE_KEYS, "node"
    )
    return sorted_rows.mapInArrow(partial(_find_tile_edges, scheme=scheme), edge_schema)


def _bucket_members(unique_docs: DataFrame) -> DataFrame:
    """Return ``bucket``, ``node``, ``size`` and the bucket's ``first`` node, for buckets with at least two texts."""
    members = unique_docs.select(explode("buckets").alias("bucket"), "node", "size")
    shared_buckets = materialize(
        members.groupBy("bucket").count().filter("count > 1").select("bucket")
    )
    members = materialize(members.join(shared_buckets, "bucket", "left_semi"))
    return null_safe_join(
        members, members.groupBy("bucket").agg(F.min("node").alias("first")), ["bucket"]
    )


def _find_unresolved_buckets(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the members of buckets that span several clusters, ignoring each bucket's first member.

    Members outside the largest cluster are flagged as probes.
    """
    clustered = members.filter(col("node") != col("first")).join(roots, "node", "left")
    clustered = clustered.select(
        col("bucket").alias("group"),
        "node",
        "size",
        coalesce("root", "node").alias("root"),
    )
    cluster_sizes = clustered.groupBy("group", "root").count()
    largest_cluster = F.max(struct("count", "root"))["root"]
    unresolved = (
        cluster_sizes.groupBy("group")
        .agg(largest_cluster.alias("largest"), count("*").alias("classes"))
        .filter("classes > 1")
    )
    is_probe = col("root") != col("largest")
    return null_safe_join(clustered, unresolved, ["group"], "inner").select(
        "group", "node", "size", is_probe.alias("is_probe")
    )


def cluster_by_minhash(docs: DataFrame, scheme: MinHash = MinHash()) -> DataFrame:
    """Return each row's ``doc_id`` and ``class_id``, the smallest id in its cluster of verified near duplicates.

    Null, empty and blank texts form one cluster. Texts are never truncated, and duplicate rows are preserved. A null id
    is clustered like any other, but is the ``class_id`` only if its cluster has no other id. Empty input gives empty
    output, and other columns are ignored.
    """
    band_starts = range(1, scheme.permutations - scheme.band_rows + 2, scheme.band_rows)
    buckets = array(
        *(
            xxhash64(lit(start), F.slice("signature", start, scheme.band_rows))
            for start in band_starts
        )
    )
    signatures = docs.select(
        document_key().alias("key"),
        unhex(sha2(utf8("text"), 256)).alias("digest"),
        length(utf8("text")).alias("size"),
        signature("text", scheme).alias("signature"),
    )
    hashed_docs = materialize(
        signatures.select("key", "digest", "size", buckets.alias("buckets"))
    )
    representatives = materialize(
        hashed_docs.groupBy("digest").agg(F.min("key").alias("node"))
    )
    unique_docs = (
        hashed_docs.withColumnRenamed("key", "node")
        .join(representatives, "node", "left_semi")
        .dropDuplicates(["node"])
    )

    members = materialize(_bucket_members(unique_docs))
    texts = docs.select(document_key().alias("node"), utf8("text").alias("text"))
    texts = materialize(
        texts.join(members, "node", "left_semi").dropDuplicates(["node"])
    )

    star_groups = members.select(col("first").alias("group"), "node", "size").distinct()
    star_groups = star_groups.withColumns(
        {"is_probe": col("node") == col("group"), "group": xxhash64("group")}
    )
    roots = connected_components(_build_verified_edges(star_groups, texts, scheme))
    roots = connected_components(
        roots.union(
            _build_verified_edges(
                materialize(_find_unresolved_buckets(members, roots)), texts, scheme
            )
        )
    )

    class_id = coalesce("root", "node")["doc_id"]
    clusters = representatives.join(roots, "node", "left").select(
        "digest", class_id.alias("class_id")
    )
    return null_safe_join(
        hashed_docs.select("key.doc_id", "digest"), clusters, ["digest"]
    ).drop("digest")
