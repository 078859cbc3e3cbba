"""Apply ranked byte-pair encoding (BPE) merges to words.

A short word is stored as two contiguous arrays: its tokens and the merge rank of each adjacent pair. Each step scans
for the lowest rank, merges that pair and recomputes the ranks on both sides, until no pair can be merged. Words with
the same token count are stacked into one matrix so that each step is vectorized.
"""

import heapq
from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pandas as pd

# Scanning is quadratic, so longer words keep their ranks in a heap. The result is the same.
SHORT_WORD_PARTS = 96
_NO_RANK = np.iinfo(np.uint32).max


def _drop_column_per_row(matrix: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Remove entry ``columns[i]`` from each row i, shifting later entries left."""
    return np.where(
        np.arange(matrix.shape[1] - 1) < columns[:, None], matrix[:, :-1], matrix[:, 1:]
    )


class Merges:
    """BPE merge table. ``merges`` holds (left id, right id, merged id) tuples, highest priority first."""

    def __init__(self, merges: Sequence[tuple[int, int, int]]):
        left, right, self._merged = np.array(merges, np.int64).reshape(-1, 3).T
        self._pairs = pd.Index(left << 32 | right)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        return (
            self._pairs.get_indexer(pairs.ravel()).astype(np.uint32).reshape(left.shape)
        )

    def apply(self, symbols: np.ndarray, lengths: np.ndarray) -> list[bytes]:
        """Return each word's tokens packed as 32-bit ids. ``symbols`` holds the base symbols of all words, concatenated."""
        symbols = symbols.astype(np.int32)
        starts = np.cumsum(lengths) - lengths
        packed = np.full(len(lengths), b"", object)
        for i in np.flatnonzero(lengths > SHORT_WORD_PARTS):
            packed[i] = (
                self._merge_long(symbols[starts[i] : starts[i] + lengths[i]])
                .astype("<i4")
                .tobytes()
            )

        max_width = lengths.max(where=lengths <= SHORT_WORD_PARTS, initial=1)
        word_indices = np.zeros(0, np.int64)
        tokens = np.zeros((0, max_width), np.int32)
        ranks = np.zeros((0, max_width - 1), np.uint32)
        for width in range(max_width, 0, -1):
            if len(new_indices := np.flatnonzero(lengths == width)):
                new_tokens = symbols[starts[new_indices, None] + np.arange(width)]
                word_indices = np.concatenate([word_indices, new_indices])
                tokens = np.concatenate([tokens, new_tokens])
                ranks = np.concatenate(
                    [ranks, self._ranks(new_tokens[:, :-1], new_tokens[:, 1:])]
                )
            is_done = (ranks == _NO_RANK).all(axis=1)
            packed[word_indices[is_done]] = (
                tokens[is_done]
                .astype("<i4")
                .view(f"V{4 * width}")
                .ravel()
                .astype(object)
            )
            if width > 1:
                word_indices = word_indices[~is_done]
                tokens, ranks = self._merge_lowest(tokens[~is_done], ranks[~is_done])
        return packed.tolist()

    def _merge_lowest(
        self, tokens: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge the leftmost lowest-ranked pair in each row and recompute the adjacent ranks."""
        rows = np.arange(len(tokens))
        merge_positions = ranks.argmin(axis=1)
        tokens = _drop_column_per_row(tokens, merge_positions)
        tokens[rows, merge_positions] = self._merged[ranks[rows, merge_positions]]
        ranks = _drop_column_per_row(ranks, merge_positions)
        rows = np.concatenate([rows, rows])
        adjacent = np.concatenate([merge_positions - 1, merge_positions])
        in_bounds = (adjacent >= 0) & (adjacent < ranks.shape[1])
        rows = rows[in_bounds]
        adjacent = adjacent[in_bounds]
        ranks[rows, adjacent] = self._ranks(
            tokens[rows, adjacent], tokens[rows, adjacent + 1]
        )
        return tokens, ranks

    def _merge_long(self, symbols: np.ndarray) -> np.ndarray:
        """Merge a long word using a doubly linked list of tokens, a min-heap of ranks and a position list per rank."""
        tokens = np.append(symbols, -1)
        next_index = np.arange(1, len(tokens) + 1)
        prev_index = np.arange(-1, len(tokens) - 1)
        ranks = np.full(len(tokens), _NO_RANK, np.uint32)
        pending_by_rank, rank_heap = defaultdict(list), []

        def update_ranks(boundaries: np.ndarray) -> None:
            ranks[boundaries] = self._ranks(
                tokens[boundaries], tokens[next_index[boundaries]]
            )
            boundaries = boundaries[np.argsort(ranks[boundaries])]
            unique_ranks, group_starts = np.unique(ranks[boundaries], return_index=True)
            for rank, group in zip(
                unique_ranks.tolist(), np.split(boundaries, group_starts[1:])
            ):
                if rank not in pending_by_rank:
                    heapq.heappush(rank_heap, rank)
                pending_by_rank[rank].append(group)

        update_ranks(np.arange(len(symbols)))
        while (rank := heapq.heappop(rank_heap)) != _NO_RANK:
            positions = np.unique(np.concatenate(pending_by_rank.pop(rank)))
            positions = positions[ranks[positions] == rank]
            if not len(positions):
                continue
            # Pairs overlap in a run of identical tokens, so merge only every other pair.
            run_start = (
                np.arange(len(positions))
                * np.r_[True, next_index[positions[:-1]] != positions[1:]]
            )
            positions = positions[
                (np.arange(len(positions)) - np.maximum.accumulate(run_start)) % 2 == 0
            ]
            removed = next_index[positions]
            tokens[positions], tokens[removed], ranks[removed] = (
                self._merged[rank],
                -1,
                _NO_RANK,
            )
            next_index[positions] = next_index[removed]
            prev_index[next_index[positions]] = positions
            update_ranks(
                np.concatenate([positions, prev_index[positions[positions > 0]]])
            )
        return tokens[tokens >= 0]
