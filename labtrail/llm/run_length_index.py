"""A run-length Burrows-Wheeler transform (BWT) index for computing matching statistics against one text shard.

Based on Gagie, Navarro and Prezza, "Optimal-time text indexing in BWT-runs bounded space" (2018), and
Boucher et al., "PHONI: streamed matching statistics with multi-genome references" (2021).
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from labtrail.llm.arrays import ranges, find_run_offsets

# Alphabet: 0 terminates the shard, 1 terminates each text, and byte values start at 2.
_TEXT_END, _FIRST_BYTE, _SYMBOL_BITS = 1, 2, 9
_LANE_BYTES = 512


class RunLengthIndex:
    """A run-length encoded BWT, with suffix array samples at both ends of each run.

    The full suffix array exists only during construction. Matches never cross the text boundaries
    in ``data`` given by ``offsets``, and match lengths are capped at ``longest``.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, longest: int):
        text = np.append(
            np.insert(data.astype(np.int16) + _FIRST_BYTE, offsets[1:], _TEXT_END),
            np.int16(0),
        )
        suffix_array = build_suffix_array(text)
        bwt = text[suffix_array - 1]
        run_offsets = find_run_offsets(bwt)

        self.longest = longest
        self.n_runs = len(run_offsets) - 1
        self._windows = sliding_window_view(np.pad(text, (0, longest)), longest)
        self._edges = run_offsets
        self._symbols = bwt[run_offsets[:-1]]
        self._first_samples = suffix_array[run_offsets[:-1]]
        self._last_samples = suffix_array[run_offsets[1:] - 1]

        # LF mapping: a stable sort by symbol puts the runs in the order of their suffixes with that symbol prepended.
        self._by_symbol = np.argsort(self._symbols, kind="stable")
        self._sort_keys = (
            self._symbols[self._by_symbol].astype(np.int64) * self.n_runs
            + self._by_symbol
        )
        run_lengths = np.diff(run_offsets)[self._by_symbol]
        self._step_back = np.empty(self.n_runs, np.int64)
        self._step_back[self._by_symbol] = (
            np.cumsum(run_lengths) - run_lengths - run_offsets[self._by_symbol]
        )

    def matching_statistics(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the length of the longest indexed substring starting at each byte of the query texts.

        Texts are split into overlapping lanes, which are scanned backwards in lockstep.
        """
        lane_counts = -(-np.diff(offsets) // _LANE_BYTES)
        starts = (
            np.repeat(offsets[:-1], lane_counts)
            + ranges(np.zeros_like(lane_counts), lane_counts) * _LANE_BYTES
        )
        ends = np.minimum(
            starts + _LANE_BYTES + self.longest - 1, np.repeat(offsets[1:], lane_counts)
        )
        longest_first = np.argsort(starts - ends)
        ends, sizes = ends[longest_first], (ends - starts)[longest_first]

        statistics = np.zeros(len(data), np.int32)
        rows, ref_positions, match_lengths = np.zeros((3, len(ends)), np.int64)
        for step in range(1, sizes.max(initial=0) + 1):
            positions = ends[: np.count_nonzero(sizes >= step)] - step
            rows = rows[: len(positions)]
            ref_positions = ref_positions[: len(positions)]
            match_lengths = match_lengths[: len(positions)]
            symbols = data[positions].astype(np.int64) + _FIRST_BYTE
            runs = np.searchsorted(self._edges, rows, "right") - 1
            if len(mismatches := np.flatnonzero(self._symbols[runs] != symbols)):
                nearest = self._nearest_run(
                    symbols[mismatches],
                    runs[mismatches],
                    ref_positions[mismatches],
                    match_lengths[mismatches],
                )
                (
                    runs[mismatches],
                    rows[mismatches],
                    ref_positions[mismatches],
                    match_lengths[mismatches],
                ) = nearest
            rows = rows + self._step_back[runs]
            ref_positions = ref_positions - 1
            match_lengths = np.minimum(match_lengths + 1, self.longest)
            statistics[positions] = np.maximum(statistics[positions], match_lengths)
        return statistics

    def _nearest_run(
        self,
        symbols: np.ndarray,
        runs: np.ndarray,
        ref_positions: np.ndarray,
        match_lengths: np.ndarray,
    ) -> tuple:
        """Find each query symbol's previous or next run, whichever preserves the longer match.

        Returns the run, the BWT row, its text position and the preserved match length (-1 for an unknown symbol).
        """
        insert_positions = np.searchsorted(
            self._sort_keys, symbols * self.n_runs + runs
        )
        prev_runs = self._by_symbol[insert_positions - 1]
        next_runs = self._by_symbol[insert_positions % self.n_runs]
        current_windows = self._windows[ref_positions]

        def compute_lcp(candidate_runs: np.ndarray, samples: np.ndarray) -> np.ndarray:
            differs = current_windows != self._windows[samples[candidate_runs]]
            lcp = np.where(differs.any(axis=1), differs.argmax(axis=1), self.longest)
            return np.where(
                self._symbols[candidate_runs] == symbols,
                np.minimum(lcp, match_lengths),
                -1,
            )

        prev_lcp = compute_lcp(prev_runs, self._last_samples)
        next_lcp = compute_lcp(next_runs, self._first_samples)
        use_prev = prev_lcp >= next_lcp
        return (
            np.where(use_prev, prev_runs, next_runs),
            np.where(use_prev, self._edges[prev_runs + 1] - 1, self._edges[next_runs]),
            np.where(
                use_prev, self._last_samples[prev_runs], self._first_samples[next_runs]
            ),
            np.maximum(prev_lcp, next_lcp),
        )


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of a text ending in a unique 0 by prefix doubling, re-sorting only tied suffixes."""
    size = len(text)
    prefix_length = 63 // _SYMBOL_BITS
    padded = np.pad(text, (0, prefix_length))
    keys = np.zeros(size, np.int64)
    for shift in range(prefix_length):
        keys = keys << _SYMBOL_BITS | padded[shift : shift + size]

    suffix_array = np.arange(size)
    tied = np.arange(size)
    ranks = np.empty(size, np.int64)
    while len(tied):
        order = np.argsort(keys)
        suffix_array[tied] = suffix_array[tied[order]]
        group_offsets = find_run_offsets(keys[order])
        group_sizes = np.diff(group_offsets)
        ranks[suffix_array[tied]] = np.repeat(tied[group_offsets[:-1]], group_sizes)
        tied = tied[np.repeat(group_sizes > 1, group_sizes)]
        keys = (
            ranks[suffix_array[tied]] * size + ranks[suffix_array[tied] + prefix_length]
        )
        prefix_length *= 2
    return suffix_array
