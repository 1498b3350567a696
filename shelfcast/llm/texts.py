"""Utilities for processing text with NumPy in blocks small enough to fit in the CPU cache.

Texts are never split across blocks, so task memory is proportional to the block size or the longest text.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from shelfcast.llm.arrays import (
    RollingHash,
    split_by_budget,
    expand_group_sizes,
    offsets,
)

BLOCK_BYTES = 1 << 17
_ROW_OVERHEAD_BYTES = 64

# Character classes. A word is a run of one class, except that GAP is a separator and each LONER is its own word.
GAP, LETTER, SYMBOL, LONER = range(4)
_UNSPACED_SCRIPT_PATTERN = regex.compile(
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)
_WORD_CHAR_PATTERN = regex.compile(r"[\p{L}\p{M}\p{N}]")


def sanitize_text(column: Column | str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with the Unicode replacement character."""
    text = col(column) if isinstance(column, str) else column
    return make_valid_utf8(coalesce(text.cast("string"), lit("")))


def make_block_udf(func: Callable, return_type: str) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` on one block of its input arrays at a time.

    ``func`` must return a list or array with one value per row, or a dict of arrays for a struct type.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def to_arrow_array(values) -> pa.Array:
        if isinstance(values, dict):
            values = pa.StructArray.from_arrays(list(values.values()), list(values))
        return (
            values.cast(arrow_type)
            if isinstance(values, pa.Array)
            else pa.array(values, arrow_type)
        )

    def evaluate(*columns: pa.Array) -> pa.Array:
        chunks = [
            to_arrow_array(func(*(column[lo:hi] for column in columns)))
            for lo, hi in _block_ranges(columns)
        ]
        return pa.concat_arrays(chunks or [to_arrow_array([])])

    return arrow_udf(evaluate, return_type)


def split_batches(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into slices with roughly ``block_bytes`` of text each."""
    for batch in batches:
        yield from (
            batch[lo:hi] for lo, hi in _block_ranges(batch.columns, block_bytes)
        )


def _block_ranges(columns, block_bytes: int = BLOCK_BYTES) -> list[tuple[int, int]]:
    # Allocating and freeing a chunk this large makes glibc reuse memory across blocks, avoiding repeated page faults.
    np.empty(128 * BLOCK_BYTES, np.uint8)
    row_bytes = np.full(len(columns[0]), _ROW_OVERHEAD_BYTES)
    for column in columns:
        if column.type in (pa.string(), pa.large_string()):
            row_bytes += pc.binary_length(column).fill_null(0).to_numpy()
    return split_by_budget(row_bytes, block_bytes)


def lower_code(character: str) -> int:
    """Return the case-folded code point of a character."""
    folded = character.casefold()
    return ord(folded if len(folded) == 1 else character.lower()[0])


def word_kind(character: str) -> int:
    """Classify a character for word segmentation.

    Words are runs of letters and digits. In scripts written without spaces, each character is its own word.
    """
    if _UNSPACED_SCRIPT_PATTERN.match(character):
        return LONER
    return LETTER if _WORD_CHAR_PATTERN.match(character) else GAP


class TextBlock:
    """A batch of texts concatenated into one code point array, with a newline after each text."""

    def __init__(self, texts: pa.Array):
        strings = texts.to_pylist()
        self.size = len(strings)
        self.lengths = np.fromiter(map(len, strings), np.int64, self.size)
        self.bounds = offsets(self.lengths + 1)
        self.codes = np.frombuffer(
            "\n".join([*strings, ""]).encode("utf-32-le"), "<u4"
        ).astype(np.int64)
        self._alphabet = None

    def mapped(self, func: Callable[[str], int], dtype: type = np.uint8) -> np.ndarray:
        """Map every character through ``func``, calling it only once per distinct character."""
        if self._alphabet is None:
            self._alphabet = [
                *range(128),
                *np.unique(self.codes[self.codes >= 128]).tolist(),
            ]
        lookup = np.zeros(self._alphabet[-1] + 1, dtype)
        lookup[self._alphabet] = [func(chr(code)) for code in self._alphabet]
        return lookup[self.codes]

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the characters selected by ``mask`` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.bounds))


class Words:
    """Word spans of a block, derived from character classes. Text ``i`` has words ``bounds[i]:bounds[i + 1]``."""

    def __init__(self, block: TextBlock, char_classes: np.ndarray):
        is_boundary = np.ones(len(char_classes) + 1, bool)
        is_boundary[1:-1] = (char_classes[1:] != char_classes[:-1]) | (
            char_classes[1:] == LONER
        )
        boundaries = np.flatnonzero(is_boundary)
        word_runs = np.flatnonzero(char_classes[boundaries[:-1]] != GAP)
        self.starts = boundaries[word_runs]
        self.ends = boundaries[word_runs + 1]
        self.bounds = np.searchsorted(self.starts, block.bounds)
        self.counts = np.diff(self.bounds)
        self.owners = np.repeat(np.arange(block.size), self.counts)

    def hashes(self, codes: np.ndarray) -> np.ndarray:
        """Hash each word using the given per-character codes."""
        return RollingHash(codes).between(self.starts, self.ends)

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of every n-gram of ``length`` words within a single text."""
        text_indices, positions = expand_group_sizes(
            np.maximum(self.counts - length + 1, 0)
        )
        return text_indices, self.bounds[text_indices] + positions
