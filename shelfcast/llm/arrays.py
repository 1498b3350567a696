"""NumPy helpers for ragged arrays and 64-bit hashing."""

from itertools import pairwise

import numpy as np
import pyarrow as pa

_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 1 << 64)


def offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each item (the exclusive prefix sum), followed by the total size."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def expand_group_sizes(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group sizes into each element's group index and position within its group."""
    group_ids = np.repeat(np.arange(len(counts)), counts)
    return group_ids, np.arange(len(group_ids)) - offsets(counts)[group_ids]


def find_run_boundaries(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by the array length."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def split_by_budget(sizes: np.ndarray, budget: int) -> list[tuple[int, int]]:
    """Split items into consecutive index ranges, each exceeding the size budget by at most its last item."""
    return list(pairwise(find_run_boundaries(offsets(sizes)[:-1] // budget).tolist()))


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and list offsets."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit values with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


class RollingHash:
    """64-bit polynomial rolling hash over a symbol sequence. Equal spans have equal hashes at any position."""

    def __init__(self, symbols: np.ndarray):
        terms = np.full(len(symbols), _HASH_BASE, np.uint64).cumprod()
        terms *= symbols.astype(np.uint64) + np.uint64(1)
        self._sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(terms, out=self._sums[1:])
        self._shifts = np.full(len(symbols) + 1, _HASH_BASE_INVERSE, np.uint64)
        self._shifts[0] = 1
        np.cumprod(self._shifts, out=self._shifts)

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash the spans ``[start, end)``, mixed so that all bits are uniformly distributed."""
        return splitmix64(
            (self._sums[ends] - self._sums[starts]) * self._shifts[starts]
        )

    def sliding(self, length: int) -> np.ndarray:
        """Hash all spans of the given length without mixing; only the high bits are uniformly distributed."""
        return (self._sums[length:] - self._sums[:-length]) * self._shifts[:-length]


class HashIndex:
    """Index of sorted 64-bit hashes. A prefilter on the high bits rejects most misses before the binary search."""

    def __init__(self, sorted_hashes: np.ndarray):
        self._hashes = sorted_hashes
        self._shift = 64 - min(max(len(sorted_hashes).bit_length() + 5, 12), 24)
        self._seen = np.zeros(1 << (64 - self._shift), bool)
        self._seen[sorted_hashes >> self._shift] = True

    def matches(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query positions and index positions of all matching hash pairs."""
        candidates = np.flatnonzero(self._seen[(hashes >> self._shift).view(np.int64)])
        first_match = np.searchsorted(self._hashes, hashes[candidates], "left")
        candidate_idx, match_offsets = expand_group_sizes(
            np.searchsorted(self._hashes, hashes[candidates], "right") - first_match
        )
        return candidates[candidate_idx], first_match[candidate_idx] + match_offsets


class SparseCounts:
    """Per-row counts of ``2 ** bits`` hashed features, in compressed sparse row (CSR) format."""

    def __init__(self, rows: np.ndarray, hashes: np.ndarray, row_count: int, bits: int):
        key_dtype = np.uint32 if row_count << bits < 1 << 32 else np.uint64
        keys = (rows.astype(key_dtype) << bits) | (hashes >> (64 - bits)).astype(
            key_dtype
        )
        keys.sort()
        run_bounds = find_run_boundaries(keys)
        unique_keys = keys[run_bounds[:-1]].astype(np.int64)
        self.rows = unique_keys >> bits
        self.features = unique_keys & ((1 << bits) - 1)
        self.counts = np.diff(run_bounds)
        self.bounds = np.searchsorted(self.rows, np.arange(row_count + 1))
