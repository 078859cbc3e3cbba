"""Exact substring deduplication across a corpus, using matching statistics on run-length indexes.

A corpus is too large for one task to index, so the index is sharded by content. Texts are split into segments such that
any two with a window of ``min_bytes`` in common have the same anchor (see ``minimizers``). Then:

1. Only the anchors are shuffled. A segment with a unique anchor cannot match, so its text is not shuffled.
2. The remaining segments are shuffled by anchor. Tasks index the earliest segment per anchor and stream later segments
   through that index (see ``run_length_index``). A window is a duplicate if its matching statistic reaches ``min_bytes``.
3. Tasks emit the windows with no earlier match. All other candidate windows are marked as duplicates, so identical
   segments can safely be deduplicated to the earliest one in intermediate steps.

Hashes only determine partitioning; matches are decided on the actual bytes. To handle skew, the segments of a hot anchor
are deduplicated and re-split using longer anchors, until no anchor has more than ``max_anchor_segments``.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    get,
    length,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from ledgerlake.llm.batches import (
    computed,
    split_batch,
    concat_ranges,
    rebatch_by_group,
)
from ledgerlake.llm.documents import utf8
from ledgerlake.llm.minimizers import segment_texts
from ledgerlake.llm.run_length_index import RunLengthIndex
from ledgerlake.scratch import materialize
from ledgerlake.session import settings, shuffle_partitions

_BLOCK_BYTES = 4 << 20
# Size limit for the segments that share one index, small enough for the index to fit in the CPU cache.
_MAX_INDEX_BYTES = 1 << 20
_DOCUMENT_KEYS = ["rank", "variant"]
_POSITION_KEYS = [*_DOCUMENT_KEYS, "start"]
_POSITION_SCHEMA = "rank long, variant long, start int"
# Separator between indexed segments. The 256 byte values map to the symbols above it.
_SEPARATOR = 1
# Anchor salting depends on row order, which may change when a task is retried.
_SHUFFLE_RETRY_SETTINGS = {
    "spark.sql.shuffle.orderIndependentChecksum.enableFullRetryOnMismatch": "true"
}


def _document_key_columns() -> list[Column]:
    """Return the document sort key as two longs, kept compact because every anchor row includes it."""
    rank = coalesce(col("doc_id").cast("long"), lit((1 << 63) - 1))
    return [rank.alias("rank"), xxhash64(utf8("text")).alias("variant")]


def _extract_anchors(
    batches: Iterable[pa.RecordBatch], window: int, gram: int
) -> Iterator[pa.RecordBatch]:
    """Yield segments without their text. Anchors repeated in a block are flagged as shared and salted after the first."""
    for block in (
        block for batch in batches for block in split_batch(batch, _BLOCK_BYTES)
    ):
        segments = segment_texts(block["text"].to_pylist(), window, gram)
        _, first_indices, inverse, counts = np.unique(
            segments.anchor, return_index=True, return_inverse=True, return_counts=True
        )
        salt = np.arange(len(inverse)) - first_indices[inverse]
        yield pa.record_batch(
            {name: block[name].take(segments.text) for name in _DOCUMENT_KEYS}
            | {
                "start": segments.start.astype(np.int32),
                "end": segments.end.astype(np.int32),
                "anchor": segments.anchor ^ salt,
                "is_shared": counts[inverse] > 1,
            }
        )


def _split_regions(
    batches: Iterable[pa.RecordBatch], window: int, gram: int
) -> Iterator[pa.RecordBatch]:
    """Segment the windows between each pair of ``edges``, keeping the earliest of any identical segments per block."""
    for block in (
        block for batch in batches for block in split_batch(batch, _BLOCK_BYTES)
    ):
        regions = [
            (
                row["rank"],
                row["variant"],
                row["start"] + start,
                row["text"][start : end + window - 1],
            )
            for row in block.sort_by(
                [(name, "ascending") for name in _POSITION_KEYS]
            ).to_pylist()
            for start, end in zip(row["edges"][::2], row["edges"][1::2])
        ]
        ranks, variants, offsets, texts = zip(*regions)
        segments = segment_texts(texts, window, gram)
        first_index_by_text: dict[bytes, int] = {}
        for segment_idx, (text_idx, start, end) in enumerate(
            zip(*map(memoryview, segments[1:]))
        ):
            first_index_by_text.setdefault(
                texts[text_idx][start : end + window - 1], segment_idx
            )
        anchors, regions, starts, _ = np.take(
            segments, list(first_index_by_text.values()), axis=1
        )
        yield pa.record_batch(
            {
                "rank": np.take(ranks, regions),
                "variant": np.take(variants, regions),
                "start": (np.take(offsets, regions) + starts).astype(np.int32),
                "anchor": anchors,
                "text": pa.array(first_index_by_text, pa.binary()),
            }
        )


def _anchor_lengths(window: int) -> list[int]:
    """Return the anchor lengths to try in ascending order, ending with the full window length."""
    return sorted({max(1, window * percent // 100) for percent in (32, 76, 100)})


def _run_boundaries(mask: np.ndarray) -> np.ndarray:
    """Return the start and end offsets of the runs of true values."""
    return np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2).T


def _build_index(
    symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> RunLengthIndex:
    text = symbols.take(concat_ranges(starts, lengths + 1), mode="clip")
    text[np.cumsum(lengths + 1) - 1] = _SEPARATOR
    return RunLengthIndex(text)


def _unmatched_window_mask(
    data: bytes, bounds: np.ndarray, anchors: np.ndarray, window: int
) -> np.ndarray:
    """Return a mask of the offsets in ``data`` that start a window not found in any earlier segment.

    Segment i is ``data[bounds[i]:bounds[i + 1]]``, and segments with the same anchor are in corpus order. Each iteration
    indexes the first segment per anchor and streams the others through the index. Their unmatched windows may still
    duplicate each other, so they are re-segmented using longer anchors for the next iteration.
    """
    symbols = np.frombuffer(data, np.uint8).astype(np.int16) + _SEPARATOR + 1
    starts, lengths = bounds[:-1], np.diff(bounds)
    is_unmatched = np.zeros(len(data), bool)
    is_unmatched[concat_ranges(starts, lengths - window + 1)] = True
    longer_grams = iter(_anchor_lengths(window)[1:])
    while (is_query := pd.Index(anchors).duplicated()).any():
        is_indexed = pd.Index(anchors).duplicated(keep=False) & ~is_query
        index = _build_index(symbols, starts[is_indexed], lengths[is_indexed])
        query_offsets = concat_ranges(starts[is_query], lengths[is_query])
        match_lengths = index.matching_statistics(
            symbols[query_offsets], lengths[is_query]
        )
        is_unmatched[query_offsets[match_lengths >= window]] = False

        is_pending = np.zeros(len(data), bool)
        is_pending[concat_ranges(starts[is_query], lengths[is_query] - window + 1)] = (
            True
        )
        pending_runs = _run_boundaries(is_pending & is_unmatched)
        texts = [
            data[start : end + window - 1] for start, end in pending_runs.T.tolist()
        ]
        segments = segment_texts(texts, window, next(longer_grams, window))
        starts = pending_runs[0, segments.text] + segments.start
        lengths = segments.end - segments.start + window - 1
        anchors = segments.anchor
    return is_unmatched


def _find_first_occurrences(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield the runs of windows that have no earlier occurrence."""
    for block in rebatch_by_group(batches, ["anchor"], _MAX_INDEX_BYTES):
        texts = block["text"].to_numpy(zero_copy_only=False)
        bounds = np.cumsum([0, *map(len, texts)])
        starts, ends = _run_boundaries(
            _unmatched_window_mask(
                b"".join(texts), bounds, block["anchor"].to_numpy(), window
            )
        )
        segment_indices = np.searchsorted(bounds, starts, "right") - 1
        shift = (block["start"].to_numpy() - bounds[:-1])[segment_indices]
        yield pa.record_batch(
            {name: block[name].take(segment_indices) for name in _DOCUMENT_KEYS}
            | {
                "start": (starts + shift).astype(np.int32),
                "end": (ends + shift).astype(np.int32),
            }
        )


def _symmetric_difference(left: Column, right: Column) -> Column:
    return sort_array(concat(array_except(left, right), array_except(right, left)))


def _collect_run_boundaries(runs: DataFrame, output_col: str) -> DataFrame:
    """Collect the sorted start and end offsets of each document's disjoint ``runs``, merging adjacent runs."""
    edges = _symmetric_difference(collect_set("start"), collect_set("end"))
    return (
        runs.repartition(*_DOCUMENT_KEYS)
        .groupBy(*_DOCUMENT_KEYS)
        .agg(edges.alias(output_col))
    )


def _split_without_hot_anchors(
    regions: DataFrame, window: int, grams: list[int], max_segments: int
) -> Iterator[DataFrame]:
    """Yield DataFrames with no hot anchors that together contain the first occurrence of every window in ``regions``."""
    for gram in grams:
        split_regions = partial(_split_regions, window=window, gram=gram)
        segments = materialize(
            regions.mapInArrow(
                split_regions, f"{_POSITION_SCHEMA}, anchor long, text binary"
            )
        )
        hot_anchors = materialize(
            segments.groupBy("anchor")
            .count()
            .where(col("count") > max_segments)
            .select("anchor")
        )
        if hot_anchors.isEmpty():
            yield segments
            return
        yield segments.join(hot_anchors, "anchor", "left_anti")
        hot_groups = segments.join(hot_anchors, "anchor", "left_semi").groupBy(
            "anchor", "text"
        )
        deduplicated = hot_groups.agg(
            F.min(struct(*_POSITION_KEYS)).alias("place")
        ).select("place.*", "anchor", "text")
        regions = deduplicated.withColumn(
            "edges", array(lit(0), length("text") - window + 1)
        )
    # The final anchors span full windows, so deduplication has left one segment per anchor.
    yield deduplicated


def _find_duplicate_boundaries(
    docs: DataFrame, window: int, max_anchor_segments: int
) -> DataFrame:
    """Return the boundaries (``edges``) of the runs of duplicate windows in each candidate document."""
    if window < 2:
        raise ValueError("min_bytes must be at least 2")
    grams = _anchor_lengths(window)
    texts = docs.select(
        *_document_key_columns(), lit(0).alias("start"), utf8("text").alias("text")
    )

    extract_anchors = partial(_extract_anchors, window=window, gram=grams[0])
    anchors = texts.mapInArrow(
        extract_anchors, f"{_POSITION_SCHEMA}, end int, anchor long, is_shared boolean"
    )
    anchor_counts = anchors.withColumn(
        "pieces", count("*").over(Window.partitionBy("anchor"))
    )
    with settings(docs.sparkSession, _SHUFFLE_RETRY_SETTINGS):
        candidates = materialize(
            _collect_run_boundaries(
                anchor_counts.where(col("is_shared") | (col("pieces") > 1)), "edges"
            )
        )

    regions = texts.join(candidates.hint("shuffle_hash"), _DOCUMENT_KEYS)
    segments = reduce(
        DataFrame.unionByName,
        _split_without_hot_anchors(regions, window, grams, max_anchor_segments),
    )
    shards = segments.repartition(
        shuffle_partitions(docs.sparkSession), "anchor"
    ).sortWithinPartitions("anchor", *_POSITION_KEYS)
    first_seen = _collect_run_boundaries(
        shards.mapInArrow(
            partial(_find_first_occurrences, window=window),
            f"{_POSITION_SCHEMA}, end int",
        ),
        "new",
    )

    duplicate_edges = _symmetric_difference(col("edges"), coalesce("new", array()))
    return materialize(
        candidates.join(first_seen, _DOCUMENT_KEYS, "left").select(
            *_DOCUMENT_KEYS, duplicate_edges.alias("edges")
        )
    )


def _with_duplicate_spans(
    docs: DataFrame, min_bytes: int, max_anchor_segments: int
) -> DataFrame:
    """Return each input row as a ``row`` struct, with the byte ``spans`` covered by its duplicate windows."""
    edges = col("edges")
    byte_edges = transform(edges, lambda edge, i: edge + i % 2 * (min_bytes - 1))

    def is_span_boundary(_: Column, i: Column) -> Column:
        next_start = i + i % 2
        return coalesce(
            get(edges, next_start) - get(edges, next_start - 1) >= min_bytes, lit(True)
        )

    def select_edges(parity: int) -> Column:
        return F.filter(
            F.filter(byte_edges, is_span_boundary), lambda _, i: i % 2 == parity
        )

    spans = zip_with(
        select_edges(0),
        select_edges(1),
        lambda start, end: struct(start.alias("start"), end.alias("end")),
    )
    duplicate_boundaries = _find_duplicate_boundaries(
        docs, min_bytes, max_anchor_segments
    ).where(size(edges) > 0)
    duplicate_spans = duplicate_boundaries.select(
        *_DOCUMENT_KEYS, spans.alias("spans")
    ).hint("shuffle_hash")
    keyed_docs = docs.select(*_document_key_columns(), struct("*").alias("row"))
    return keyed_docs.join(duplicate_spans, _DOCUMENT_KEYS, "left").select(
        "row", coalesce("spans", array()).alias("spans")
    )


def _split_around_spans(texts: pa.Array, spans: pa.Array) -> Iterator[list[bytes]]:
    for text, text_spans in zip(texts.to_pylist(), spans.to_pylist()):
        starts, ends = [0, *(span["end"] for span in text_spans)], [
            *(span["start"] for span in text_spans),
            len(text),
        ]
        yield [text[start:end] for start, end in zip(starts, ends)]


def _remove_byte_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.array(map(b"".join, _split_around_spans(texts, spans)), pa.binary())


def _remove_text_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.array(
        [
            "".join(part.decode(errors="ignore") for part in parts)
            for parts in _split_around_spans(texts, spans)
        ]
    )


def find_repeats(
    docs: DataFrame, min_bytes: int = 100, max_anchor_segments: int = 1024
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, maximal duplicate ``spans`` (start, end) and ``kept`` bytes.

    A byte of the UTF-8 text is removed if it lies in a substring of ``min_bytes`` that also occurs earlier: in a document
    with a smaller id, or at a lower offset in the same document. Occurrences may overlap, but never cross documents.

    Null, empty and short texts have nothing removed. Long texts are never truncated. Null ids sort last. Duplicate rows
    count as one document, so they get the same result and are not deduplicated against each other. Empty input gives
    empty output; other columns are ignored.
    """
    text = utf8("row.text")
    return _with_duplicate_spans(
        docs.select("doc_id", "text"), min_bytes, max_anchor_segments
    ).select(
        "row.doc_id",
        length(text).cast("long").alias("n_bytes"),
        "spans",
        computed(_remove_byte_spans, "binary", text, col("spans")).alias("kept"),
    )


def remove_repeats(
    docs: DataFrame, min_bytes: int = 100, max_anchor_segments: int = 1024
) -> DataFrame:
    """Remove the spans found by ``find_repeats`` from ``text``, preserving all rows and columns.

    A character is dropped if any of its bytes is removed. Null text stays null; fully duplicated text becomes empty.
    """
    deduplicated_text = computed(
        _remove_text_spans, "string", utf8("row.text"), col("spans")
    )
    text = when(size("spans") > 0, deduplicated_text).otherwise(col("row.text"))
    docs_with_spans = _with_duplicate_spans(docs, min_bytes, max_anchor_segments)
    return docs_with_spans.select(
        col("row").withField("text", text).alias("row")
    ).select("row.*")
