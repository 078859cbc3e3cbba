"""Mix sources to target weights, using subset sum to meet each source's budget.

Each source's target is first filled with full passes over the source. For the remaining budget, its documents are
counted by exact size. Each size is sampled proportionally to preserve the source's length distribution, and a bounded
knapsack over the remaining counts closes the final gap, exactly where possible. The allocated number of documents of
each size is then selected in seeded hash order.

Planning tasks receive only a source's size histogram (one row per distinct size), never its documents.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    least,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
)

from ledgerlake.llm.batches import computed, group_bounds, rebatch_by_group
from ledgerlake.llm.documents import document_key, replicate_documents, utf8
from ledgerlake.operators.joins import null_safe_join
from ledgerlake.operators.numbering import with_row_number
from ledgerlake.scratch import materialize

# Budget reserved for the knapsack, whose table has one entry per sum. The larger value is tried if the first is inexact.
_KNAPSACK_RESERVES = (1 << 12, 1 << 17)


def _word_counts(texts: pa.Array) -> pa.Array:
    counts = []
    for text in texts.to_pylist():
        codes = np.frombuffer(b" " + text, np.uint8)
        is_space = (codes == ord(" ")) | (codes - ord("\t") <= ord("\r") - ord("\t"))
        counts.append(np.count_nonzero(is_space[:-1] > is_space[1:]))
    return pa.array(counts, pa.int64())


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace. Returns 0 for null."""
    return computed(_word_counts, "long", utf8(text))


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return ``source`` and ``weight``, assigning ``cycle`` round-robin to sources in code point order, nulls last."""
    sources = (
        docs.select("source")
        .distinct()
        .withColumn("is_unnamed", col("source").isNull())
    )
    numbered_sources = with_row_number(
        sources, ["is_unnamed", "source"], "number", after=-1
    )
    weight = lit([float(value) for value in cycle])[
        (col("number") % len(cycle)).cast("int")
    ]
    return numbered_sources.select("source", weight.alias("weight"))


def _source_targets(sources: DataFrame, share: float, max_copies: int) -> Column:
    """Split the budget across sources by weight, redistributing any excess over a source's cap to the others."""
    cap = col("source_size") * max_copies
    weight = col("weight")
    scale = 0.0
    while True:
        is_capped = cap <= weight * scale
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if (
            not uncapped_weight
            or (next_scale := (total_size * share - capped_size) / uncapped_weight)
            <= scale
        ):
            return least(cap.cast("double"), weight * scale)
        scale = next_scale


def _binary_split_counts(counts: np.ndarray) -> Iterator[tuple[int, int]]:
    """Split each count into bundles of 1, 2, 4, ... whose subsets can sum to any number up to that count."""
    for size_idx, count in enumerate(counts.tolist()):
        bundle_size = 1
        while count > 0:
            yield size_idx, min(bundle_size, count)
            count = count - bundle_size
            bundle_size = 2 * bundle_size


def nearest_subset_sum(
    sizes: np.ndarray, counts: np.ndarray, budget: int
) -> np.ndarray:
    """Return how many of each positive size, up to its count, sum closest to ``budget``. Ties favour the lower sum."""
    is_reachable = np.zeros(2 * budget + 1, bool)
    is_reachable[0] = True
    last_bundle = np.zeros((len(is_reachable), 2), np.int32)
    for size_idx, quantity in _binary_split_counts(counts):
        if is_reachable[budget]:
            break
        weight = sizes[size_idx] * quantity
        new_sums = (
            np.flatnonzero(is_reachable[:-weight] > is_reachable[weight:]) + weight
        )
        is_reachable[new_sums], last_bundle[new_sums] = True, (size_idx, quantity)
    sums = np.flatnonzero(is_reachable)
    remaining = sums[np.abs(sums - budget).argmin()]
    allocation = np.zeros_like(counts)
    while remaining:
        size_idx, quantity = last_bundle[remaining]
        allocation[size_idx] += quantity
        remaining -= sizes[size_idx] * quantity
    return allocation


def allocate_budget(
    sizes: np.ndarray, counts: np.ndarray, draws: np.ndarray, budget: int
) -> np.ndarray:
    """Return how many documents of each size to select for ``budget``, which must be less than their total size.

    Proportional shares are rounded up in a random order that favours larger fractional parts, so rare sizes are not
    underrepresented. ``draws`` holds one random number between 0 and 1 per size.
    """
    for reserve in _KNAPSACK_RESERVES:
        proportional_budget = max(budget - reserve, 0)
        fractions, integer_parts = np.modf(
            counts * (proportional_budget / (sizes @ counts))
        )
        allocation = integer_parts.astype(np.int64)
        order = np.argsort(
            draws / (1 - draws) * (1 - fractions) / (fractions + 1e-12), kind="stable"
        )
        allocation[order] += (
            np.cumsum(sizes[order]) <= proportional_budget - sizes @ allocation
        )
        allocation[order] += nearest_subset_sum(
            sizes[order], (counts - allocation)[order], budget - sizes @ allocation
        )
        if sizes @ allocation == budget:
            break
    return allocation


def _plan_sources(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each histogram row, compute its source's full ``passes`` and how many documents get an ``extra`` copy."""
    for batch in rebatch_by_group(batches, ["source"]):
        passes, extra = np.zeros((2, len(batch)), np.int64)
        sizes, counts, draws, targets = (
            batch[name].to_numpy() for name in ("size", "count", "draw", "target")
        )
        for start, end in pairwise(group_bounds(batch, ["source"])):
            group = slice(start, end)
            passes[group], budget = divmod(
                math.floor(targets[start] + 0.5), sizes[group] @ counts[group]
            )
            extra[group] = allocate_budget(
                sizes[group], counts[group], draws[group], budget
            )
        yield batch.select(["source", "size", "first"]).append_column(
            "passes", passes
        ).append_column("extra", extra)


def _plan_copies(
    docs: DataFrame,
    weights: DataFrame,
    size: Column | None,
    share: float,
    max_copies: int,
    seed: int,
) -> DataFrame:
    size = word_count("text") if size is None else greatest(size.cast("long"), lit(0))
    doc_sizes = materialize(
        docs.select(document_key("source").alias("key"), "source", size.alias("size"))
    )
    seeded_hash = partial(xxhash64, lit(seed))
    ranked_docs = with_row_number(
        doc_sizes.withColumn("draw", seeded_hash("key")),
        ["source", "size", "draw", "key"],
        "number",
    )
    counts = ranked_docs.groupBy("source", "size").agg(
        F.count("*").alias("count"), F.min("number").alias("first")
    )
    counts = materialize(counts)

    max_weights = weights.groupBy("source").agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources = null_safe_join(
        counts.groupBy("source").agg(expr("sum(size * count)").alias("source_size")),
        max_weights,
        ["source"],
    )
    sources = materialize(sources.withColumn("weight", greatest("weight", lit(0.0))))
    sources = sources.select(
        "source",
        "source_size",
        _source_targets(sources, share, max_copies).alias("target"),
    )

    histograms = null_safe_join(counts.filter("size > 0"), sources, ["source"])
    histograms = histograms.withColumn(
        "draw", shiftrightunsigned(seeded_hash("source", "size"), 11) / 2**53
    )
    allocation_schema = (
        counts.select("source", "size", "first")
        .schema.add("passes", "long")
        .add("extra", "long")
    )
    partitioned_histograms = histograms.repartition("source").sortWithinPartitions(
        "source", "size"
    )
    allocations = materialize(
        partitioned_histograms.mapInArrow(_plan_sources, allocation_schema)
    )

    plan = null_safe_join(
        null_safe_join(ranked_docs, allocations, ["source", "size"]),
        sources,
        ["source"],
    )
    copies = col("passes") + (col("number") - col("first") < col("extra")).cast("int")
    return plan.select(
        "key",
        "source",
        "size",
        "source_size",
        "target",
        coalesce(copies, lit(0)).alias("copies"),
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    size: Column | None = None,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 1,
) -> DataFrame:
    """Return each row's ``doc_id``, ``source``, ``size`` and ``copies``, with its source's ``source_size`` and ``target``.

    The budget is ``share`` of the total size, split across sources by their ``weight`` in ``weights``. Each target is
    capped at ``max_copies`` times the source size, and each row at ``max_copies`` copies. ``size`` defaults to the word
    count; pass a column to use another measure, such as a token count.

    Null is treated as a regular source. Sources without a positive weight and rows of size 0, such as null and empty
    texts, get no copies. Documents are never split, so a source with a few long documents only approximates its target.
    Duplicate rows and null ids are counted normally. Rows of equal size are selected by a hash of ``seed`` and the row,
    so results are deterministic regardless of partitioning. Empty input gives empty output; other columns are ignored.
    """
    return (
        _plan_copies(docs, weights, size, share, max_copies, seed)
        .select("key.doc_id", "*")
        .drop("key")
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    size: Column | None = None,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 1,
) -> DataFrame:
    """Replicate each row of ``docs`` by its number of copies in ``plan_mix``, preserving all columns."""
    plan = _plan_copies(docs, weights, size, share, max_copies, seed)
    return replicate_documents(
        docs,
        document_key("source"),
        plan.groupBy("key").agg(F.sum("copies").alias("copies")),
    )
