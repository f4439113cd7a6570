"""Anchors (minimizers): keys for sliding byte windows, usually shared by adjacent windows.

A window's anchor is the minimum hash of its fixed-length substrings (Roberts et al., "Reducing
storage requirements for biological sequence comparison", 2004). Identical windows have the same
anchor, so duplicates can be grouped by anchor at a fraction of the cost of one key per window.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from careloom.llm.arrays import (
    GOLDEN_GAMMA,
    find_runs,
    lengths_to_offsets,
    slice_by_size,
    mix64,
    window_minima,
)

WORD_BYTES = 8
TAG_BITS = 32

_BYTES_PER_BATCH = 1 << 15


class AnchoredRuns(NamedTuple):
    """Maximal runs of windows sharing an anchor: string index, byte offset, count and anchor."""

    string: np.ndarray
    first: np.ndarray
    n_windows: np.ndarray
    anchor: np.ndarray


@dataclass(frozen=True)
class AnchorScheme:
    """Minimizer scheme using substrings of ``anchor_bytes`` within windows of ``window_bytes``.

    An anchor packs a bucket index below ``n_buckets`` and a tag within that bucket. Different
    substrings can collide, but are very unlikely to collide under two different seeds.
    """

    window_bytes: int
    anchor_bytes: int
    n_buckets: int
    seed: int

    def runs(self, data: np.ndarray, lengths: np.ndarray) -> AnchoredRuns:
        """Find anchor runs in concatenated byte strings. Each must be at least one window long."""
        offsets = lengths_to_offsets(lengths)
        start_chunks, hash_chunks = [], []
        for batch in slice_by_size(lengths, _BYTES_PER_BATCH):
            batch_offset = offsets[batch.start]
            hashes = self._hashes(data[batch_offset : offsets[batch.stop]])
            min_hashes = window_minima(
                hashes, self.window_bytes - self.anchor_bytes + 1
            )
            is_run_start = np.append(True, min_hashes[1:] != min_hashes[:-1])
            is_run_start[offsets[batch] - batch_offset] = True
            local_starts = np.flatnonzero(is_run_start)
            start_chunks.append(local_starts + batch_offset)
            hash_chunks.append(min_hashes[local_starts])
        starts = np.concatenate(start_chunks)
        hashes = mix64(np.concatenate(hash_chunks))
        string_idx = np.repeat(
            np.arange(len(lengths)), np.diff(np.searchsorted(starts, offsets))
        )
        start_limits = (offsets[1:] - self.window_bytes + 1)[string_idx]
        n_windows = np.minimum(np.append(starts[1:], len(data)), start_limits) - starts
        buckets = (hashes >> TAG_BITS) * self.n_buckets >> TAG_BITS
        anchors = (buckets << TAG_BITS | hashes.astype(np.uint32)).view(np.int64)
        valid_idx = np.flatnonzero(n_windows > 0)
        return AnchoredRuns(
            *(col[valid_idx] for col in (string_idx, starts, n_windows, anchors))
        )

    def _hashes(self, data: np.ndarray) -> np.ndarray:
        words = np.ndarray(len(data) - WORD_BYTES + 1, "<u8", data, strides=1)
        word_hashes = mix64(words + np.uint64(self.seed))
        count = len(data) - self.anchor_bytes + 1
        last_offset = self.anchor_bytes - WORD_BYTES
        hashes = word_hashes[last_offset:].copy()
        for offset in range(0, last_offset, WORD_BYTES):
            hashes *= GOLDEN_GAMMA
            hashes += word_hashes[offset : offset + count]
        return hashes


def flatten_binary_column(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a binary column and the length of each value."""
    values = column.to_pylist()
    return np.frombuffer(b"".join(values), np.uint8), np.fromiter(
        map(len, values), np.int64
    )


def sorted_runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices that sort ``keys``, and the start and length of each run of equal keys."""
    order = np.argsort(keys)
    return order, *find_runs(keys[order])
