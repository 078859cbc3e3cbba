"""Split texts into overlapping segments so that identical windows fall in segments with the same key.

A *window* is any substring of ``window`` bytes. Its *minimizer* is its n-gram of ``gram`` bytes with the lowest hash,
and its *anchor* is that hash, which depends only on the window's content. Adjacent windows usually share a minimizer,
and each such run forms one *segment* (Roberts et al., "Reducing storage requirements for biological sequence
comparison", 2004).
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

# Number of windows hashed at once, chosen to keep the arrays in the CPU cache.
_SECTION_BYTES = 1 << 14
_POSITION_MASK = np.uint64((1 << 24) - 1)
# Fibonacci hashing constant: 2^64 divided by the golden ratio, an odd number whose multiples are evenly distributed.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Segments(NamedTuple):
    """Parallel arrays where segment i covers the windows starting in ``range(start[i], end[i])`` of text ``text[i]``."""

    anchor: np.ndarray
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray


def _mix_bits(values: np.ndarray) -> np.ndarray:
    mixed = values * _HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    return mixed


def _ngram_hashes(data: bytes, gram: int) -> np.ndarray:
    width = min(gram, 8)
    words = np.ndarray(len(data) - width + 1, "<u8", data + bytes(8), strides=(1,))
    hashes = _mix_bits(words & np.uint64((1 << 8 * width) - 1))
    while width < gram:
        step = min(width, gram - width)
        hashes = _mix_bits(hashes[:-step]) + hashes[step:]
        width += step
    return hashes


def _minimizer_positions(hashes: np.ndarray, ngrams_per_window: int) -> np.ndarray:
    """Return the position of the minimum in each sliding window of ``ngrams_per_window`` hashes, leftmost on ties."""
    minima = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while width < ngrams_per_window:
        step = min(width, ngrams_per_window - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width += step
    return minima & _POSITION_MASK


def _iter_sections(
    texts: Sequence[bytes], window: int
) -> Iterator[list[tuple[int, int, bytes]]]:
    """Yield size-bounded lists of (text index, offset, bytes) chunks that together cover every window exactly once."""
    chunks, size = [], 0
    for text_index, text in enumerate(texts):
        for offset in range(0, len(text) - window + 1, _SECTION_BYTES):
            chunks.append(
                (
                    text_index,
                    offset,
                    text[offset : offset + _SECTION_BYTES + window - 1],
                )
            )
            size += len(chunks[-1][2])
            if size >= _SECTION_BYTES:
                yield chunks
                chunks, size = [], 0
    if chunks:
        yield chunks


def segment_texts(texts: Sequence[bytes], window: int, gram: int) -> Segments:
    """Return the segments of all ``texts`` in order. Each window belongs to exactly one segment."""
    results = [np.zeros((4, 0), np.int64)]
    for section in _iter_sections(texts, window):
        text_indices, offsets, chunks = zip(*section)
        bounds = np.cumsum([0, *map(len, chunks)])
        window_ends = bounds[1:] - window + 1
        hashes = _ngram_hashes(b"".join(chunks), gram)
        positions = _minimizer_positions(hashes, window - gram + 1)
        is_boundary = np.concatenate([[True], positions[1:] != positions[:-1], [True]])
        is_boundary[bounds[:-1]] = is_boundary[window_ends] = True
        segment_bounds = np.flatnonzero(is_boundary)
        starts = segment_bounds[:-1]
        ends = segment_bounds[1:]
        chunk_indices = np.searchsorted(bounds, starts, "right") - 1
        shift = (offsets - bounds[:-1])[chunk_indices]
        segments = np.stack(
            [
                hashes[positions[starts]].view(np.int64),
                np.take(text_indices, chunk_indices),
                starts + shift,
                ends + shift,
            ]
        )
        results.append(segments[:, starts < window_ends[chunk_indices]])
    return Segments(*np.concatenate(results, axis=1))
