"""Exact top-k inner product search on a bit-sliced index.

For each block of rows, the index stores one bitmap per bit of each quantised component. Adding these slices with
bitwise full adders processes 64 rows per machine word and produces a query's scores in bit-sliced form. The top-k rows
are selected by scanning from the most significant slice down (Rinfret, O'Neil and O'Neil, "Bit-Sliced Index
Arithmetic", 2001).

Rows and queries are both partitioned into blocks of bounded size, and every query block is joined to every index
block. Neither side is broadcast, since both grow with the data. Each block pair yields up to k candidates per query.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    transform,
    xxhash64,
)

from ledgerlake.llm.batches import concat_ranges
from ledgerlake.scratch import materialize, materialize_with_metrics
from ledgerlake.session import shuffle_partitions

BLOCK_VALUES = 1 << 18
# Components per group. Each group's subset sums are precomputed once per block and reused across its queries.
_GROUP_SIZE = 8
_QUERY_BATCH_SIZE = 16


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack bits along the last axis into zero-padded 64-bit words."""
    padding = [(0, 0)] * (bits.ndim - 1) + [(0, -bits.shape[-1] % 64)]
    return np.ascontiguousarray(
        np.packbits(np.pad(bits, padding), axis=-1, bitorder="little")
    ).view(np.uint64)


def _add_bit_sliced(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Add two bit-sliced numbers of equal shape, with slices on the first axis, least significant first."""
    total = np.empty((len(left) + 1, *left.shape[1:]), np.uint64)
    carry = np.zeros(left.shape[1:], np.uint64)
    for sum_slice, left_slice, right_slice in zip(total, left, right):
        half_sum = left_slice ^ right_slice
        np.bitwise_xor(half_sum, carry, out=sum_slice)
        carry &= half_sum
        carry |= left_slice & right_slice
    total[-1] = carry
    return total if carry.any() else total[:-1]


def _zero_extend(slices: np.ndarray, width: int) -> np.ndarray:
    return np.concatenate(
        [slices, np.zeros((width - len(slices), *slices.shape[1:]), np.uint64)]
    )


def _subset_sums(slices: np.ndarray) -> np.ndarray:
    """Precompute the sum of every subset of each component group.

    Maps shape (slice, component, word) to (slice, group, subset, word). Bit i of a subset mask selects component i.
    """
    grouped = slices.reshape(len(slices), -1, _GROUP_SIZE, 1, slices.shape[-1])
    sums = np.zeros_like(grouped[:, :, 0])
    for component in range(_GROUP_SIZE):
        new_sums = _add_bit_sliced(
            sums,
            np.broadcast_to(
                _zero_extend(grouped[:, :, component], len(sums)), sums.shape
            ),
        )
        sums = np.concatenate([_zero_extend(sums, len(new_sums)), new_sums], axis=2)
    return sums


def _weighted_sums(
    subset_sums: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, int]:
    """Return the weighted component sums for each row of ``weights``, shaped (slice, query, word), and their bias.

    Each bit plane of the weights selects a subset of the components. The sign plane has negative weight, so the
    complement of its sum is added instead, which introduces the same bias in every row.
    """
    num_planes = int(np.abs(weights).max()).bit_length() + 1
    subset_masks = np.packbits(
        weights.T[:, None] >> np.arange(num_planes)[:, None] & 1,
        axis=0,
        bitorder="little",
    )
    terms = subset_sums[:, np.arange(len(subset_masks))[:, None, None], subset_masks]
    while (half := terms.shape[1] // 2) > 0:
        pair_sums = _add_bit_sliced(terms[:, :half], terms[:, half : 2 * half])
        unpaired = terms[:, 2 * half :]
        terms = (
            np.concatenate([pair_sums, _zero_extend(unpaired, len(pair_sums))], axis=1)
            if unpaired.size
            else pair_sums
        )
    terms = terms[:, 0]
    terms[:, -1] = ~terms[:, -1]
    low_slices, high_slices = [], terms[:, 0]
    for plane in range(1, num_planes):
        low_slices.append(high_slices[:1])
        high_slices = _add_bit_sliced(
            _zero_extend(high_slices[1:], len(terms)), terms[:, plane]
        )
    return np.concatenate([*low_slices, high_slices]), ((1 << len(terms)) - 1) << (
        num_planes - 1
    )


def _top_k_rows(
    scores: np.ndarray, eligible: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return (query, row) indices of each query's top-k ``eligible`` rows, breaking ties by lowest row index."""
    selected, tied = np.zeros_like(eligible), eligible
    for bits in scores[::-1]:
        candidates = selected | tied & bits
        exceeds_k = np.bitwise_count(candidates).sum(axis=1, keepdims=True) > k
        selected, tied = np.where(exceeds_k, selected, candidates), tied & np.where(
            exceeds_k, bits, ~bits
        )
    selected, tied = (
        np.unpackbits(bitmap.view(np.uint8), axis=1, bitorder="little")
        for bitmap in (selected, tied)
    )
    remaining_slots = k - selected.sum(axis=1, dtype=np.int32, keepdims=True)
    return np.nonzero(
        selected | tied & (tied.cumsum(axis=1, dtype=np.int32) <= remaining_slots)
    )


def _to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Return a matrix with one row per vector, truncated or zero-padded to ``width``."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(width, lengths.max())), np.int64)
    matrix.ravel()[
        concat_ranges(np.arange(len(vectors)) * matrix.shape[1], lengths)
    ] = vectors.flatten().to_numpy()
    return matrix[:, :width]


def _slice_block(rows: pa.Table) -> pa.Table:
    """Bit-slice one block, storing components as offsets from its minimum (``lowest``) to avoid a sign slice."""
    rows = rows.sort_by("vec_id")
    vectors = rows["vector"].combine_chunks()
    width = _GROUP_SIZE * max(
        math.ceil(vectors.value_lengths().to_numpy().max() / _GROUP_SIZE), 1
    )
    values = _to_matrix(vectors, width).T
    offsets = values - values.min()
    slices = np.stack(
        [
            _pack_bits(offsets >> bit & 1 > 0)
            for bit in range(max(int(offsets.max()).bit_length(), 1))
        ]
    )
    return pa.table(
        {
            "block": rows["block"][:1],
            "vec_ids": [rows["vec_id"].to_numpy()],
            "width": [width],
            "lowest": [values.min()],
            "slices": [slices.tobytes()],
        }
    )


def _search_blocks(
    batches: Iterable[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    for pair in (pair for batch in batches for pair in batch.to_struct_array()):
        vec_ids = pair["vec_ids"].values.to_numpy()
        width = pair["width"].as_py()
        slices = np.frombuffer(pair["slices"].as_py(), np.uint64).reshape(
            -1, width, math.ceil(len(vec_ids) / 64)
        )
        subset_sums = _subset_sums(slices)
        query_ids, vectors = pair["queries"].values.flatten()
        query_ids = query_ids.to_numpy()
        all_weights = _to_matrix(vectors, width)
        results = []
        for start in range(0, len(query_ids), _QUERY_BATCH_SIZE):
            ids = query_ids[start : start + _QUERY_BATCH_SIZE]
            weights = all_weights[start : start + _QUERY_BATCH_SIZE]
            sums, bias = _weighted_sums(subset_sums, weights)
            query_idx, row_idx = _top_k_rows(
                sums, _pack_bits(vec_ids != ids[:, None]), k
            )
            # Scores fit in 64 bits, so they can be reconstructed modulo 2^64.
            bits = sums[:64, query_idx, row_idx // 64] >> (row_idx % 64).astype(
                np.uint64
            ) & np.uint64(1)
            offset_scores = _pack_bits(bits.T > 0)[:, 0] - np.uint64(bias % 2**64)
            scores = (
                offset_scores.view(np.int64)
                + pair["lowest"].as_py() * weights.sum(axis=1)[query_idx]
            )
            results.append([ids[query_idx], vec_ids[row_idx], scores])
        yield pa.record_batch(
            [*np.concatenate(results, axis=1)], ["query_id", "vec_id", "score"]
        )


def _quantise_into_blocks(
    vectors_df: DataFrame, scale: int, block_values: int
) -> tuple[DataFrame, int]:
    """Return the valid, deduplicated rows as ``vec_id``, quantised ``vector`` and ``block``, and the block count."""
    scaled = transform("embedding", lambda x: x.cast("double") * scale)
    # A null or non-finite component makes this sum null, infinite or NaN, all of which fail the overflow check.
    squared_norm = aggregate(
        scaled, lit(0.0), lambda acc, x: acc + F.pow(F.abs(x) + 1, 2)
    )
    valid_df = vectors_df.select("vec_id", "embedding").filter(
        col("vec_id").isNotNull() & (squared_norm < 2.0**63)
    )
    deduped_df = valid_df.groupBy(col("vec_id").cast("long")).agg(
        F.min(transform(scaled, lambda x: floor(x)))
    )
    deduped_df = deduped_df.toDF("vec_id", "vector")
    quantised_df, metrics = materialize_with_metrics(
        deduped_df, count=count("*"), width=F.max(size("vector"))
    )
    num_blocks = (
        metrics["count"] // max(block_values // max(metrics["width"] or 0, 64), 64) + 1
    )
    return (
        quantised_df.withColumn("block", pmod(xxhash64("vec_id"), num_blocks)),
        num_blocks,
    )


def build_index(
    vectors_df: DataFrame, scale: int = 256, block_values: int = BLOCK_VALUES
) -> DataFrame:
    """Build the index from ``vec_id`` and ``embedding``, with one row per block of about ``block_values`` components.

    Each component x is quantised to floor(scale * x), and shorter vectors are zero-padded. A row is dropped if its id
    or vector is null, a component is null or non-finite, or the vector is so large that a score might overflow 64 bits.
    Rows are deduplicated by id, keeping the lexicographically smallest quantised vector. Other columns are ignored.
    """
    quantised_df, _ = _quantise_into_blocks(vectors_df, scale, block_values)
    index_schema = (
        "block long, vec_ids array<long>, width long, lowest long, slices binary"
    )
    return materialize(
        quantised_df.groupBy("block").applyInArrow(_slice_block, index_schema)
    )


def search(
    index_df: DataFrame,
    queries_df: DataFrame,
    k: int,
    scale: int = 256,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return each query's top-k matches by inner product as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    ``queries_df`` is preprocessed as in ``build_index``. A query never matches its own id, and ties are broken by the
    smaller ``vec_id``. If a query has fewer than k matches, all are returned. The result is empty if there are no
    queries or the index is empty.
    """
    quantised_df, num_query_blocks = _quantise_into_blocks(
        queries_df, scale, block_values
    )
    max_index_block = index_df.agg(F.max("block")).first()[0] or 0
    query_blocks_df = quantised_df.groupBy(col("block").alias("query_block")).agg(
        collect_list(struct("vec_id", "vector"))
    )
    query_blocks_df = query_blocks_df.toDF("query_block", "queries")

    def replicate(df: DataFrame, block_col: str, max_block: int) -> DataFrame:
        replicated_df = df.withColumn(
            block_col, explode(sequence(lit(0).cast("long"), lit(max_block)))
        )
        return replicated_df.repartition(
            shuffle_partitions(index_df.sparkSession), "block", "query_block"
        )

    index_blocks_df = replicate(index_df, "query_block", num_query_blocks - 1).hint(
        "merge"
    )
    pairs_df = index_blocks_df.join(
        replicate(query_blocks_df, "block", max_index_block), ["block", "query_block"]
    )
    candidates_df = pairs_df.mapInArrow(
        partial(_search_blocks, k=k), "query_id long, vec_id long, score long"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(col("rank") <= k)
