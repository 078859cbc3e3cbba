"""A run-length compressed Burrows-Wheeler transform (BWT) index for computing matching statistics.

For each BWT run, the index stores the symbol, the row range, the last-to-first (LF) mapping and suffix array samples at
both ends; the full suffix array is discarded (Gagie, Navarro and Prezza, "Optimal-Time Text Indexing in BWT-runs Bounded
Space", 2018). Patterns are scanned backwards as in Boucher et al., "PHONI: Streamed Matching Statistics with Multi-Genome
References" (2021): each LF step extends the match by one symbol, and on a mismatch the search jumps to the nearer end
of a run of the query symbol. The search is vectorised across patterns, advancing one symbol per NumPy step.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_COMPARISON_BATCH_SIZE = 24


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. ``text`` must end with a unique 0 sentinel."""
    symbol_bits = max(int(text.max()).bit_length(), 1)
    prefix_len = min(63 // symbol_bits, len(text))
    keys = np.zeros(len(text), np.int64)
    for offset in range(prefix_len):
        keys <<= symbol_bits
        keys[: len(text) - offset] |= text[offset:]
    order = np.empty(len(text), np.int32)
    rank = np.empty(len(text), np.int32)
    rows = suffixes = np.arange(len(text), dtype=np.int32)
    while len(rows):
        sort_indices = np.argsort(keys)
        suffixes = suffixes[sort_indices]
        keys = keys[sort_indices]
        is_boundary = np.r_[True, keys[1:] != keys[:-1], True]
        order[rows] = suffixes
        rank[suffixes] = np.maximum.accumulate(rows * is_boundary[:-1])
        is_tied = ~(is_boundary[:-1] & is_boundary[1:])
        rows, suffixes = rows[is_tied], suffixes[is_tied]
        keys = rank[suffixes].astype(np.int64) << 32 | rank[suffixes + prefix_len]
        prefix_len *= 2
    return order


class RunLengthIndex:
    """A run-length BWT index over positive integer ``symbols``. A *row* is an index into the suffix array."""

    def __init__(self, symbols: np.ndarray):
        padded = np.concatenate(
            [symbols, np.zeros(_COMPARISON_BATCH_SIZE, symbols.dtype)]
        )
        text = padded[: len(symbols) + 1]
        suffixes = suffix_array(text)
        bwt = text[suffixes - 1]
        bounds = np.flatnonzero(np.r_[True, bwt[1:] != bwt[:-1], True]).astype(np.int32)

        self._text_from = sliding_window_view(padded, _COMPARISON_BATCH_SIZE)
        self._start, run_ends = bounds[:-1], bounds[1:]
        run_symbols = bwt[self._start]
        self._first_sample = suffixes[self._start]
        self._last_sample = suffixes[run_ends - 1]

        self._symbol_and_run = np.sort(
            run_symbols.astype(np.int64) << 32 | np.arange(self.runs)
        )
        self._by_symbol = self._symbol_and_run.astype(np.int32)
        lengths = np.diff(bounds)
        mapped_start = np.empty(self.runs, np.int32)
        mapped_start[self._by_symbol] = (
            np.cumsum(lengths[self._by_symbol]) - lengths[self._by_symbol]
        )
        mapped_run = np.repeat(np.arange(self.runs, dtype=np.int32), lengths)[
            mapped_start
        ]
        # Store each run's fields contiguously, so that an LF step needs only one memory access.
        lf_table = np.column_stack(
            [run_symbols, run_ends, mapped_start - self._start, mapped_run]
        )
        self._symbol, self._end, self._shift, self._mapped_run = lf_table.T

    @property
    def runs(self) -> int:
        return len(self._start)

    def matching_statistics(
        self, patterns: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """For each pattern position, return the length of the longest substring starting there that occurs in the text.

        ``patterns`` is a concatenation of patterns with the given ``lengths``. Matches never cross pattern boundaries.
        """
        statistics = np.zeros(len(patterns), np.int32)
        longest_first = np.argsort(-lengths, kind="stable")
        last_positions = np.cumsum(lengths)[longest_first] - 1
        active_counts = np.searchsorted(
            -lengths[longest_first], -np.arange(lengths.max(initial=0))
        )
        # Per-pattern state: the currently matching suffix's row, run and text position, and the match length.
        state = np.zeros((4, len(lengths)), np.int64)
        state[2] = self._first_sample[0]
        for step, count in enumerate(active_counts):
            row, run, text_pos, match_len = state[:, :count]
            pattern_pos = last_positions[:count] - step
            symbols = patterns[pattern_pos]
            misses = np.flatnonzero(self._symbol[run] != symbols)
            if len(misses):
                state[:, misses] = self._nearest_run(
                    symbols[misses], run[misses], text_pos[misses], match_len[misses]
                )
            row += self._shift[run]
            run[:] = self._mapped_run[run]
            run += row >= self._end[run]
            past_run_end = np.flatnonzero(row >= self._end[run])
            run[past_run_end] = (
                np.searchsorted(
                    self._start, row[past_run_end].astype(np.int32), "right"
                )
                - 1
            )
            text_pos -= 1
            match_len += 1
            statistics[pattern_pos] = match_len
        return statistics

    def _nearest_run(
        self,
        symbols: np.ndarray,
        run: np.ndarray,
        text_pos: np.ndarray,
        match_len: np.ndarray,
    ) -> tuple:
        """Return the state at each symbol's nearest run before or after ``run``, whichever preserves the longer match.

        If a symbol does not occur in the text, the match length is -1, which the next step increments to 0.
        """
        insert_idx = np.searchsorted(
            self._symbol_and_run, symbols.astype(np.int64) << 32 | run
        )
        prev_run = self._by_symbol[insert_idx - 1]
        next_run = self._by_symbol[insert_idx % self.runs]
        samples = np.concatenate(
            [self._last_sample[prev_run], self._first_sample[next_run]]
        )
        limits = np.concatenate(
            [
                np.where(self._symbol[run_idx] == symbols, match_len, -1)
                for run_idx in (prev_run, next_run)
            ]
        )
        prev_lcp, next_lcp = self._common_length(
            np.concatenate([text_pos, text_pos]), samples, limits
        ).reshape(2, -1)
        use_prev = prev_lcp >= next_lcp
        return (
            np.where(use_prev, self._end[prev_run] - 1, self._start[next_run]),
            np.where(use_prev, prev_run, next_run),
            np.where(use_prev, *samples.reshape(2, -1)),
            np.maximum(prev_lcp, next_lcp),
        )

    def _common_length(
        self, left_pos: np.ndarray, right_pos: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Return the longest common prefix (LCP) length for each pair of text positions, capped at ``limits``."""
        lcp = np.zeros(len(left_pos), np.int64)
        active = np.flatnonzero(limits > 0)
        while len(active):
            offsets = lcp[active]
            is_mismatch = (
                self._text_from[left_pos[active] + offsets]
                != self._text_from[right_pos[active] + offsets]
            )
            all_match = ~is_mismatch.any(axis=1)
            lcp[active] = offsets = offsets + np.where(
                all_match, _COMPARISON_BATCH_SIZE, is_mismatch.argmax(axis=1)
            )
            active = active[all_match & (offsets < limits[active])]
        return np.minimum(lcp, limits)
