"""Pigeonhole filter: if a pattern is split into k + 1 pieces, a match with at most k edits contains one exactly."""

from collections.abc import Iterable
from itertools import pairwise


def partition_pattern(length: int, max_edits: int) -> list[tuple[int, int]]:
    """Return the ranges that split a pattern into ``max_edits + 1`` pieces of nearly equal length."""
    if not 0 <= max_edits < length:
        raise ValueError(
            f"A pattern of length {length} cannot allow {max_edits} edits."
        )
    return list(pairwise(length * i // (max_edits + 1) for i in range(max_edits + 2)))


def windows(
    candidate_starts: Iterable[int], length: int, padding: int, lo: int, hi: int
) -> list[list[int]]:
    """Return disjoint search ranges within ``lo:hi`` that cover a padded match at every candidate start."""
    merged = []
    for candidate_start in sorted(candidate_starts):
        start = max(candidate_start - padding, lo)
        end = min(candidate_start + length + padding, hi)
        if merged and start <= merged[-1][1]:
            merged[-1][1] = end
        else:
            merged.append([start, end])
    return merged
