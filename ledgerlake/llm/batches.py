"""Utilities for processing Arrow batches with NumPy in size-bounded slices."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, struct

MAX_SLICE_BYTES = 2 << 20


def split_batch(
    batch: pa.RecordBatch | pa.Array, max_bytes: int = MAX_SLICE_BYTES
) -> Iterator:
    """Yield consecutive slices of ``batch`` of at most ``max_bytes``. An oversized row is yielded on its own."""
    if len(batch) > 1 and batch.nbytes > max_bytes:
        yield from split_batch(batch.slice(0, len(batch) // 2), max_bytes)
        yield from split_batch(batch.slice(len(batch) // 2), max_bytes)
    elif len(batch):
        yield batch


def computed(func: Callable[..., pa.Array], return_type: str, *cols: Column) -> Column:
    """Apply ``func`` as an Arrow UDF, calling it on each size-bounded slice with one Arrow array per column."""

    @arrow_udf(return_type)
    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in split_batch(batch):
                yield func(*batch_slice.flatten())

    return apply_to_slices(struct(*(col.alias(f"_{i}") for i, col in enumerate(cols))))


def group_bounds(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the start offset of each run of equal ``keys``, followed by the row count. Comparison is null-safe."""
    key_changed = np.zeros(len(batch) - 1, bool)
    for key in keys:
        previous = batch[key][:-1]
        current = batch[key][1:]
        differs = pc.coalesce(
            pc.not_equal(previous, current),
            pc.xor(previous.is_null(), current.is_null()),
        )
        key_changed |= differs.to_numpy(zero_copy_only=False)
    return np.flatnonzero(np.r_[True, key_changed, True])


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch],
    keys: Sequence[str],
    target_bytes: int = MAX_SLICE_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Resize batches to about ``target_bytes`` without splitting a group. The input must be sorted by ``keys``."""
    buffer, bytes_added = [], 0
    for batch in batches:
        for batch_slice in split_batch(batch, target_bytes // 4):
            buffer.append(batch_slice)
            bytes_added += batch_slice.nbytes
            if bytes_added >= target_bytes:
                combined = pa.concat_batches(buffer)
                last_group_start = int(group_bounds(combined, keys)[-2])
                if last_group_start:
                    yield combined.slice(0, last_group_start)
                buffer = [combined.slice(last_group_start)]
                bytes_added = 0
    if buffer:
        yield pa.concat_batches(buffer)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each (start, length) pair."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )
