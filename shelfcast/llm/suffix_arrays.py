"""Longest previous factors from a suffix array, and the segmentation used to build it in independent partitions."""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from shelfcast.llm.arrays import (
    RollingHash,
    split_by_budget,
    expand_group_sizes,
    splitmix64,
)

MAX_SEGMENT_WINDOWS = 31
_BLOCK_BYTES = 1 << 16


def longest_previous_factors(
    data: np.ndarray,
    starts: np.ndarray,
    positions: np.ndarray,
    depth: int,
    floor: int = 1,
) -> np.ndarray:
    """For each suffix ``data[start:]``, return its longest common prefix (LCP) length with a suffix of smaller position.

    Suffixes are compared on their first ``depth`` bytes, and lengths below ``floor`` are returned as 0.
    In suffix order, the best earlier match is the nearest suffix of smaller position on either side
    (Crochemore and Ilie 2008).
    """
    suffixes = sliding_window_view(data, depth)[starts]
    order = np.argsort(suffixes.view(f"S{depth}").ravel(), kind="stable")
    suffixes = suffixes.take(order, axis=0)
    positions = positions[order]
    mismatches = np.ones((len(order) - 1, depth + 1), bool)
    np.not_equal(suffixes[1:], suffixes[:-1], out=mismatches[:, :depth])
    adjacent_lcp = mismatches.argmax(axis=1)
    left_lcp = _lcp_with_previous_smaller(positions, adjacent_lcp, floor)
    right_lcp = _lcp_with_previous_smaller(positions[::-1], adjacent_lcp[::-1], floor)[
        ::-1
    ]
    factors = np.empty(len(order), np.int64)
    factors[order] = np.maximum(left_lcp, right_lcp)
    return factors


def _lcp_with_previous_smaller(
    positions: np.ndarray, adjacent_lcp: np.ndarray, floor: int
) -> np.ndarray:
    """Compute each suffix's LCP with the nearest preceding suffix of smaller position, using pointer jumping."""
    pointers = np.arange(len(positions)) - 1
    lcp = np.concatenate(([0], adjacent_lcp))
    active = np.flatnonzero(lcp >= floor)
    while len(active := active[positions[pointers[active]] >= positions[active]]):
        skipped = pointers[active]
        lcp[active], pointers[active] = (
            np.minimum(lcp[active], lcp[skipped]),
            pointers[skipped],
        )
        active = active[lcp[active] >= floor]
    return np.where(lcp >= floor, lcp, 0)


class Segments(NamedTuple):
    """Runs of consecutive windows that share an anchor: start offset, window count, anchor and content hash."""

    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray
    contents: np.ndarray


def find_anchored_segments(
    data: np.ndarray, bounds: np.ndarray, length: int
) -> Segments:
    """Group all windows of ``length`` bytes that lie within a single text into segments.

    A window's anchor is its minimizer: the smallest hash among its substrings of half its length. It depends
    only on the window's bytes, so equal windows always share an anchor, and adjacent windows usually do.
    """
    parts = [
        Segments(
            *(
                np.zeros(0, dtype)
                for dtype in (np.int64, np.int64, np.uint64, np.uint64)
            )
        )
    ]
    for lo, hi in split_by_budget(np.diff(bounds), _BLOCK_BYTES):
        if bounds[hi] - bounds[lo] >= length:
            part = _find_block_segments(
                data[bounds[lo] : bounds[hi]], bounds[lo : hi + 1] - bounds[lo], length
            )
            parts.append(part._replace(starts=part.starts + bounds[lo]))
    return Segments(*map(np.concatenate, zip(*parts)))


def _find_block_segments(data: np.ndarray, bounds: np.ndarray, length: int) -> Segments:
    rolling_hash = RollingHash(data)
    anchor_length = (length + 1) // 2
    minimizers = _sliding_minimum(
        rolling_hash.sliding(anchor_length), length - anchor_length + 1
    )
    text_starts = bounds[:-1]
    window_stops = bounds[1:] - length + 1
    is_boundary = np.ones(len(minimizers) + 1, bool)
    is_boundary[1:-1] = minimizers[1:] != minimizers[:-1]
    is_boundary[text_starts[window_stops > text_starts]] = is_boundary[
        window_stops[window_stops > text_starts]
    ] = True
    run_bounds = np.flatnonzero(is_boundary)
    within_text = run_bounds[:-1] < np.repeat(
        window_stops, np.diff(np.searchsorted(run_bounds[:-1], bounds))
    )
    run_idx, segment_idx = expand_group_sizes(
        np.where(within_text, -(-np.diff(run_bounds) // MAX_SEGMENT_WINDOWS), 0)
    )
    starts = run_bounds[run_idx] + segment_idx * MAX_SEGMENT_WINDOWS
    window_counts = np.minimum(run_bounds[run_idx + 1] - starts, MAX_SEGMENT_WINDOWS)
    return Segments(
        starts,
        window_counts,
        splitmix64(minimizers[starts]),
        rolling_hash.between(starts, starts + window_counts + length - 1),
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values
