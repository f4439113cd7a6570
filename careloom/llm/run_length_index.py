"""A run-length compressed Burrows-Wheeler transform (BWT) index for streaming matching statistics.

The BWT is stored as runs, and the suffix array is sampled only at the two ends of each run
(Gagie, Navarro and Prezza, "Optimal-Time Text Indexing in BWT-runs Bounded Space", 2018).
Patterns are scanned backwards. While the next symbol equals the BWT symbol, the match is extended
by one last-to-first (LF) mapping step. On a mismatch, it restarts at the preceding or following run
of that symbol, whichever has the sample sharing the longer prefix with the current match (Boucher
et al., "PHONI: Streamed Matching Statistics with Multi-Genome References", 2021).
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from careloom.llm.arrays import find_runs, lengths_to_offsets

# Sentinels outside the byte range. _PATTERN_END is never indexed, so matches cannot span strings.
_STRING_END = 256
_TEXT_END = 257
_PATTERN_END = 258
_SYMBOL_BITS, _SYMBOLS_PER_KEY = 9, 7

_LANES = 2048
_SHORTEST_LANE = 16
_LONGEST_LANE = 512


class RunLengthIndex:
    """An index over concatenated byte strings that finds matches up to ``max_match_length``."""

    def __init__(self, data: np.ndarray, lengths: np.ndarray, max_match_length: int):
        text = np.append(
            _encode_symbols(data, lengths, _STRING_END), np.uint16(_TEXT_END)
        )
        suffix_array = build_suffix_array(text)
        bwt = text[suffix_array - 1]
        starts, run_lengths = find_runs(bwt)
        symbol_order = np.argsort(bwt[starts], kind="stable")
        starts = starts[symbol_order]
        run_lengths = run_lengths[symbol_order]

        self.size = len(text)
        self.n_runs = len(starts)
        self._reach = max_match_length
        self._heads = bwt[starts]
        self._run_keys = self._heads.astype(np.int64) * self.size + starts
        self._run_lengths = run_lengths
        self._mapped_rows = lengths_to_offsets(run_lengths)
        self._first_samples = suffix_array[starts]
        self._last_samples = suffix_array[starts + run_lengths - 1]
        self._contexts = sliding_window_view(
            np.pad(text, (0, max_match_length)), max_match_length
        )

    def matching_statistics(self, data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the longest match length from each pattern byte, capped at ``max_match_length``.

        Patterns are split into lanes that overlap by that length, and each step is vectorised
        across all lanes.
        """
        symbols = _encode_symbols(data, lengths, _PATTERN_END)
        lane_length = int(
            np.clip(len(symbols) // _LANES, _SHORTEST_LANE, _LONGEST_LANE)
        )
        padded = np.pad(
            symbols, (0, lane_length + self._reach), constant_values=_PATTERN_END
        )
        step_symbols = sliding_window_view(padded, lane_length + self._reach)[
            ::lane_length
        ].T.copy()
        rows = np.full(step_symbols.shape[1], self.size - 1)
        positions = rows.copy()
        match_lengths = np.zeros_like(rows)
        statistics = np.empty(step_symbols.shape, np.int32)
        for step in reversed(range(len(step_symbols))):
            rows, positions, match_lengths = self._extend(
                step_symbols[step], rows, positions, match_lengths
            )
            statistics[step] = match_lengths
        return statistics[:lane_length].T.ravel()[: len(symbols)][
            symbols != _PATTERN_END
        ]

    def _extend(
        self,
        symbols: np.ndarray,
        rows: np.ndarray,
        positions: np.ndarray,
        match_lengths: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Prepend a symbol to each lane's match and return its new row, position and length."""
        keys = symbols.astype(np.int64) * self.size + rows
        runs = np.searchsorted(self._run_keys, keys, "right") - 1
        offset_in_run = keys - self._run_keys[runs]
        extended = (
            self._mapped_rows[runs] + offset_in_run,
            positions - 1,
            match_lengths + 1,
        )
        mismatches = np.flatnonzero(
            (runs < 0) | (offset_in_run >= self._run_lengths[runs])
        )
        restarted = self._restart(
            symbols[mismatches],
            runs[mismatches],
            positions[mismatches],
            match_lengths[mismatches],
        )
        for state, values in zip(extended, restarted, strict=True):
            state[mismatches] = values
        return extended[0], extended[1], np.minimum(extended[2], self._reach)

    def _restart(
        self,
        symbols: np.ndarray,
        prev_runs: np.ndarray,
        positions: np.ndarray,
        match_lengths: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Resume at the previous run's end or the next run's start, whichever matches longer."""
        next_runs = np.minimum(prev_runs + 1, self.n_runs - 1)
        prev_runs = np.maximum(prev_runs, 0)
        samples = np.stack(
            [self._last_samples[prev_runs], self._first_samples[next_runs]]
        )
        is_mismatch = self._contexts[samples] != self._contexts[positions]
        is_mismatch[..., -1] = True
        has_symbol = self._heads[np.stack([prev_runs, next_runs])] == symbols
        prefix_lengths = np.where(
            has_symbol, np.minimum(is_mismatch.argmax(axis=2), match_lengths), -1
        )
        use_prev = prefix_lengths[0] >= prefix_lengths[1]
        rows = np.where(
            use_prev, self._mapped_rows[prev_runs + 1] - 1, self._mapped_rows[next_runs]
        )
        return (
            rows,
            (np.where(use_prev, *samples) - 1) % self.size,
            prefix_lengths.max(axis=0) + 1,
        )


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. ``text`` must end with a unique sentinel."""
    size, prefix_length = len(text), _SYMBOLS_PER_KEY
    padded = np.pad(text, (0, prefix_length))
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys <<= _SYMBOL_BITS
        keys |= padded[offset : offset + size]
    suffix_array = np.empty(size, np.int64)
    ranks = np.empty(size, np.int64)
    rows = suffixes = np.arange(size)
    while len(rows):
        key_order = np.argsort(keys)
        suffix_array[rows] = suffixes = suffixes[key_order]
        starts, lengths = find_runs(keys[key_order])
        ranks[suffixes] = np.repeat(rows[starts], lengths)
        is_tied = np.repeat(lengths > 1, lengths)
        rows, suffixes = rows[is_tied], suffixes[is_tied]
        keys = ranks[suffixes] * size + ranks[suffixes + prefix_length]
        prefix_length *= 2
    return suffix_array


def _encode_symbols(
    data: np.ndarray, lengths: np.ndarray, terminator: int
) -> np.ndarray:
    return np.insert(data.astype(np.uint16), np.cumsum(lengths), terminator)
