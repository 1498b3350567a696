"""Document fingerprints and span comparisons based on polynomial prefix hashes.

A single pass builds a text's prefix sums of ``code point * base ** position`` modulo a prime. Any span
can then be hashed in constant time, and the longest common extension of two positions is a binary search.
With three bases, different spans of n characters collide with probability below (n / 2**31)**3.
The bases are fixed, so the hashes protect against accidental collisions but not adversarial input.

All public functions are row-wise column expressions over full texts, with 0-based code point positions.
Null texts are treated as empty. Ids, duplicate rows and other columns do not affect the result.
"""

from bisect import bisect_left
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit

from shelfcast.llm.arrays import expand_group_sizes, offsets
from shelfcast.llm.texts import TextBlock, make_block_udf, sanitize_text

PRIME = (1 << 31) - 1
HASH_BASES = (742_938_285, 950_706_376, 1_343_714_438)

# Prefix and suffix lengths recorded in a fingerprint: 1, 2, 3, ..., then growing by about 20% per step.
_CHECKPOINT_LENGTHS = np.array(
    list(
        accumulate(
            range(120), lambda length, _: length + max(length // 5, 1), initial=1
        )
    )
)
_HEADER_HEX_DIGITS = 8 * (1 + len(HASH_BASES))
_CHECKPOINT_HEX_DIGITS = 16
_TABLE_BITS = 9


def fingerprint(text: Column | str) -> Column:
    """Return a hex string encoding a text's length, its hash, and hashes of increasingly long prefixes and suffixes.

    Equal texts have equal fingerprints, and fingerprint size is logarithmic in the text length. The first
    32 digits are enough to identify the text.
    """
    return make_block_udf(_compute_fingerprints, "string")(sanitize_text(text))


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate from two fingerprints the fraction of the longer text covered by the common prefix and suffix.

    The estimate is 1 for equal texts and lies between 5/6 of the true fraction and the true fraction.
    It is null if either fingerprint is null.
    """
    return make_block_udf(
        lambda a, b: list(map(_compute_similarity, a.to_pylist(), b.to_pylist())),
        "double",
    )(left, right)


def longest_common_extension(
    left: Column | str,
    right: Column | str,
    left_start: Column | int = 0,
    right_start: Column | int = 0,
) -> Column:
    """Return the length of the match starting at the given positions, or 0 if either is null or out of bounds."""
    positions = map(_to_position, (left_start, right_start))
    return make_block_udf(_compute_common_extensions, "long")(
        sanitize_text(left), sanitize_text(right), *positions
    )


def spans_equal(
    left: Column | str,
    right: Column | str,
    left_start: Column | int,
    right_start: Column | int,
    length: Column | int,
) -> Column:
    """Return whether the given spans are equal; false if a start or the length is null or out of bounds."""
    span_args = map(_to_position, (left_start, right_start, length))
    return make_block_udf(_compute_spans_equal, "boolean")(
        sanitize_text(left), sanitize_text(right), *span_args
    )


class PrefixHashes:
    """Prefix hash arrays for a block of texts, one per base."""

    def __init__(self, texts: pa.Array):
        block = TextBlock(texts)
        self.origins = block.bounds[:-1]
        self.lengths = block.lengths
        codes = block.codes + 1
        self._sums, self._inverses = [], []
        for base in HASH_BASES:
            high, low = _build_power_tables(base, len(codes))
            powers = _partial_mod_reduce(
                np.multiply.outer(high, low).ravel()[: len(codes)]
            )
            powers *= codes
            self._sums.append(offsets(_partial_mod_reduce(powers)))
            self._inverses.append(_build_power_tables(pow(base, -1, PRIME), len(codes)))

    def spans(
        self, rows: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return a matrix of hashes with one row per span and one column per base."""
        starts = self.origins[rows] + starts
        high_idx, low_idx = np.divmod(starts, 1 << _TABLE_BITS)
        return np.column_stack(
            [
                (sums[starts + lengths] - sums[starts])
                % PRIME
                * (high[high_idx] * low[low_idx] % PRIME)
                % PRIME
                for sums, (high, low) in zip(self._sums, self._inverses)
            ]
        )


def _to_position(value: Column | int) -> Column:
    return coalesce(lit(value).cast("long"), lit(-1))


def _partial_mod_reduce(values: np.ndarray) -> np.ndarray:
    """Reduce products in place to 32-bit values congruent modulo the prime, avoiding a division."""
    carry = values >> 31
    values &= PRIME
    values += carry
    return values


def _build_power_tables(base: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Build high and low lookup tables whose products give every power of ``base`` up to ``count``."""

    def compute_powers(factor: int, size: int) -> np.ndarray:
        table = np.ones(1, np.int64)
        while len(table) < size:
            table = np.concatenate(
                (table, table * pow(factor, len(table), PRIME) % PRIME)
            )
        return table[:size]

    return compute_powers(
        pow(base, 1 << _TABLE_BITS, PRIME), (count >> _TABLE_BITS) + 1
    ), compute_powers(base, 1 << _TABLE_BITS)


def _compute_fingerprints(texts: pa.Array) -> list[str]:
    hashes = PrefixHashes(texts)
    lengths = hashes.lengths
    headers = np.column_stack(
        [lengths, hashes.spans(np.arange(len(texts)), 0, lengths)]
    ).astype(">u4")
    counts = np.searchsorted(_CHECKPOINT_LENGTHS, lengths, "right")
    rows, checkpoint_idx = expand_group_sizes(counts)
    prefixes, suffixes = (
        hashes.spans(rows, start, _CHECKPOINT_LENGTHS[checkpoint_idx])[:, 0]
        for start in (0, lengths[rows] - _CHECKPOINT_LENGTHS[checkpoint_idx])
    )
    checkpoints_by_text = np.split(
        np.column_stack([prefixes, suffixes]).astype(">u4"), offsets(counts)[1:-1]
    )
    return [
        (header.tobytes() + checkpoints.tobytes()).hex()
        for header, checkpoints in zip(headers, checkpoints_by_text)
    ]


def _compute_similarity(left: str | None, right: str | None) -> float | None:
    if left is None or right is None:
        return None
    if left[:_HEADER_HEX_DIGITS] == right[:_HEADER_HEX_DIGITS]:
        return 1.0
    min_length, max_length = sorted((int(left[:8], 16), int(right[:8], 16)))
    common_length = 0
    for first_offset in (_HEADER_HEX_DIGITS, _HEADER_HEX_DIGITS + 8):
        hash_offsets = range(
            first_offset, min(len(left), len(right)), _CHECKPOINT_HEX_DIGITS
        )
        num_matching = bisect_left(
            hash_offsets, True, key=lambda i: left[i : i + 8] != right[i : i + 8]
        )
        common_length += (
            int(_CHECKPOINT_LENGTHS[num_matching - 1]) if num_matching else 0
        )
    return min(common_length, min_length) / max_length


class _PositionPairs:
    """Pairs of start positions in two blocks of texts.

    ``room`` is the shorter remaining length of each pair, and is negative if either position is out of bounds.
    """

    def __init__(
        self,
        left: pa.Array,
        right: pa.Array,
        left_starts: pa.Array,
        right_starts: pa.Array,
    ):
        self._sides = [
            (PrefixHashes(left), left_starts.to_numpy()),
            (PrefixHashes(right), right_starts.to_numpy()),
        ]
        self.room = np.minimum(
            *(
                np.where(starts < 0, -1, hashes.lengths - starts)
                for hashes, starts in self._sides
            )
        )

    def agree(self, rows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        left, right = (
            hashes.spans(rows, starts[rows], lengths) for hashes, starts in self._sides
        )
        return (left == right).all(axis=1)


def _compute_common_extensions(*columns: pa.Array) -> np.ndarray:
    pairs = _PositionPairs(*columns)
    lo = np.zeros_like(pairs.room)
    hi = pairs.room.copy()
    while len(rows := np.flatnonzero(lo < hi)):
        mid = (lo[rows] + hi[rows] + 1) // 2
        is_match = pairs.agree(rows, mid)
        lo[rows[is_match]], hi[rows[~is_match]] = mid[is_match], mid[~is_match] - 1
    return lo


def _compute_spans_equal(*columns: pa.Array) -> np.ndarray:
    pairs = _PositionPairs(*columns[:-1])
    lengths = columns[-1].to_numpy()
    is_equal = (lengths >= 0) & (lengths <= pairs.room)
    rows = np.flatnonzero(is_equal)
    is_equal[rows] = pairs.agree(rows, lengths[rows])
    return is_equal
