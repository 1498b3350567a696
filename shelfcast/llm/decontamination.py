"""Benchmark decontamination: find exact and fuzzy matches of test items in training documents.

An item that allows k word edits is split into k + 1 pieces, so any match contains at least one piece
unchanged (pigeonhole principle). Exact piece matches are found by hash, and Myers' bit-parallel
algorithm computes the edit distance around each one. Items are broadcast in size-bounded blocks,
so the corpus is never shuffled.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    lit,
    octet_length,
    pmod,
    sort_array,
    xxhash64,
)

from shelfcast.llm.arrays import HashIndex, RollingHash, split_by_budget, offsets
from shelfcast.llm.pigeonhole import partition_pattern, windows
from shelfcast.llm.texts import (
    TextBlock,
    Words,
    make_block_udf,
    split_batches,
    lower_code,
    sanitize_text,
    word_kind,
)
from shelfcast.llm.workers import (
    get_or_build_cached,
    broadcast_value,
    unique_column_name,
)
from shelfcast.sources.workspace import materialize

_LEAKS_SCHEMA = (
    "array<struct<item_id: long, start: long, end: long, edits: int, item_words: int>>"
)
_NUM_ITEM_GROUPS = 4096


def with_leaks(
    docs: DataFrame,
    items: DataFrame,
    edit_share: float = 0.2,
    min_words: int = 4,
    block_bytes: int = 16 << 20,
    name: str = "leaks",
) -> DataFrame:
    """Add an array column listing the test items (``item_id``, ``text``) found in each document.

    An item matches if its word-level edit distance (insertions, deletions and substitutions) to some
    span of the document is at most ``edit_share`` times its word count. Case and punctuation are ignored.
    Each item is listed once, with its best match: ``item_id``, ``start`` and ``end`` in code points,
    ``edits`` and ``item_words``. Null items and items shorter than ``min_words`` words are skipped to
    avoid false positives, and duplicate items count once. Each ``block_bytes`` of items requires one
    pass over the corpus.

    Each row is searched independently and in full, so duplicate rows and null ids get no special
    handling. The array is empty for null or empty texts, or if there are no items. An existing column
    called ``name`` is overwritten.
    """
    if not 0 <= edit_share < 1 or min_words < 1:
        raise ValueError(
            "edit_share must lie in [0, 1) and min_words must be positive."
        )
    temp_col = unique_column_name(docs)
    broadcast_index = None
    docs = docs.withColumn(temp_col, array().cast(_LEAKS_SCHEMA))
    for block in _iter_item_blocks(items, block_bytes):
        if broadcast_index is not None:
            docs = materialize(docs)
            broadcast_index.destroy()
        broadcast_index = broadcast_value(
            docs.sparkSession, _build_item_index(block, edit_share, min_words)
        )
        leaks = make_block_udf(partial(_find_leaks, broadcast_index), _LEAKS_SCHEMA)(
            sanitize_text()
        )
        docs = docs.withColumn(temp_col, concat(temp_col, leaks))
    return docs.withColumn(name, sort_array(temp_col)).drop(temp_col)


def remove_contaminated_docs(docs: DataFrame, items: DataFrame, **kwargs) -> DataFrame:
    """Drop the rows in which ``with_leaks`` finds a match and return the rest unchanged."""
    leaks_col = unique_column_name(docs, "leaks")
    return (
        with_leaks(docs, items, name=leaks_col, **kwargs)
        .filter(F.size(leaks_col) == 0)
        .drop(leaks_col)
    )


def edit_distances(
    pattern: Sequence, text: Sequence, anchored: bool = False
) -> list[int]:
    """For each text position, return the minimum edit distance between the pattern and a span ending there.

    With ``anchored``, spans must start at the beginning of the text. Each column of the distance matrix
    is encoded as two bit vectors of positive and negative vertical deltas (Myers 1999). Python's
    arbitrary-precision integers allow patterns of any length.
    """
    symbol_masks = defaultdict(int)
    for i, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << i
    full_mask = (1 << len(pattern)) - 1
    last_bit = 1 << (len(pattern) - 1)
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    distances = []
    for symbol in text:
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | (full_mask & ~(diag_zero | vert_pos))
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & last_bit) - bool(horiz_neg & last_bit)
        horiz_pos = horiz_pos << 1 | anchored
        vert_pos = full_mask & (horiz_neg << 1 | ~(diag_zero | horiz_pos))
        vert_neg = full_mask & horiz_pos & diag_zero
        distances.append(distance)
    return distances


def _iter_item_blocks(items: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    """Yield the deduplicated items in blocks whose sizes are computed before they are collected to the driver."""
    items = items.select(col("item_id").cast("long"), sanitize_text().alias("text"))
    bucket = pmod(xxhash64("item_id", "text"), lit(_NUM_ITEM_GROUPS))
    bucket_sizes = sorted(
        items.groupBy(bucket).agg(F.sum(octet_length("text") + 8)).collect()
    )
    for lo, hi in split_by_budget(
        np.array([size for _, size in bucket_sizes]), block_bytes
    ):
        yield items.filter(
            bucket.between(bucket_sizes[lo][0], bucket_sizes[hi - 1][0])
        ).distinct().toArrow()


def _tokenize_and_hash(block: TextBlock) -> tuple[Words, np.ndarray]:
    words = Words(block, block.mapped(word_kind))
    return words, words.hashes(block.mapped(lower_code, np.uint32))


def _build_item_index(
    items: pa.Table, edit_share: float, min_words: int
) -> dict[str, object]:
    """Build an index of the items' word hashes, edit budgets and pieces, with the pieces sorted by hash."""
    word_counts, hashes = [], []
    for batch in split_batches(items.to_batches()):
        words, word_hashes = _tokenize_and_hash(TextBlock(batch["text"]))
        word_counts += words.counts.tolist()
        hashes.append(word_hashes)
    hashes = np.concatenate(hashes)
    bounds = offsets(word_counts)
    edit_budgets = [int(count * edit_share + 1e-9) for count in word_counts]
    spans = (
        (item_idx, *span)
        for item_idx, count in enumerate(word_counts)
        if count >= min_words
        for span in partition_pattern(count, edit_budgets[item_idx])
    )
    item_indices, starts, ends = np.fromiter(spans, np.dtype((np.int64, 3))).T
    piece_hashes = RollingHash(hashes).between(
        bounds[item_indices] + starts, bounds[item_indices] + ends
    )
    order = np.argsort(piece_hashes)
    return {
        "ids": items["item_id"].to_pylist(),
        "words": hashes,
        "bounds": bounds,
        "budgets": edit_budgets,
        "piece_hashes": piece_hashes[order],
        "piece_items": item_indices[order],
        "piece_starts": starts[order],
        "piece_lengths": np.unique(ends - starts).tolist(),
    }


def _find_leaks(shared: Broadcast, texts: pa.Array) -> list[list[tuple]]:
    items, piece_index = get_or_build_cached(
        shared, lambda items: (items, HashIndex(items["piece_hashes"]))
    )
    block = TextBlock(texts)
    words, hashes = _tokenize_and_hash(block)
    rolling_hash = RollingHash(hashes)
    candidate_starts = defaultdict(set)
    for length in items["piece_lengths"]:
        rows, starts = words.runs(length)
        hits, matched_pieces = piece_index.matches(
            rolling_hash.between(starts, starts + length)
        )
        item_starts = starts[hits] - items["piece_starts"][matched_pieces]
        for row, item_idx, item_start in zip(
            rows[hits].tolist(),
            items["piece_items"][matched_pieces].tolist(),
            item_starts.tolist(),
        ):
            candidate_starts[row, item_idx].add(item_start)

    leaks = [[] for _ in range(block.size)]
    for (row, item_idx), starts in candidate_starts.items():
        pattern = items["words"][
            slice(*items["bounds"][item_idx : item_idx + 2])
        ].tolist()
        max_edits = items["budgets"][item_idx]
        search_windows = windows(
            starts, len(pattern), max_edits, *words.bounds[row : row + 2]
        )
        if best_match := _find_best_match(pattern, max_edits, hashes, search_windows):
            edits, first_word, last_word = best_match
            start = words.starts[first_word] - block.bounds[row]
            end = words.ends[last_word] - block.bounds[row]
            leaks[row].append((items["ids"][item_idx], start, end, edits, len(pattern)))
    return leaks


def _find_best_match(
    pattern: list, max_edits: int, text: np.ndarray, search_windows: list
) -> tuple[int, int, int] | None:
    """Return ``(edits, first_word, last_word)`` for the earliest best match, or None if it exceeds ``max_edits``."""
    edits, last_word, lo = min(
        (distance, lo + offset, lo)
        for lo, hi in search_windows
        for offset, distance in enumerate(edit_distances(pattern, text[lo:hi].tolist()))
    )
    if edits > max_edits:
        return None
    lookback = text[max(lo, last_word - len(pattern) - edits) : last_word + 1].tolist()
    return (
        edits,
        last_word
        - edit_distances(pattern[::-1], lookback[::-1], anchored=True).index(edits),
        last_word,
    )
