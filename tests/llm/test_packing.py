"""Tests for tokenization against direct tokenizer output, and for sequence packing against exhaustive search."""

import gc
import random
import tracemalloc
import zlib
from collections import defaultdict
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfcast.llm import queries, tokens
from shelfcast.llm.bin_completion import (
    best_fit_decreasing,
    bin_count_lower_bound,
    improve_packing,
    pack_sizes,
)
from shelfcast.llm.packing import assemble_sequences, with_sequences
from shelfcast.llm.tokens import tokenize_into_pieces, resolve_tokenizer_path
from shelfcast.sources.workspace import create_small_df
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, read_provided_table
from tests.support import assert_same_rows


def reference_pieces(rows: list[tuple], vocabulary: str, capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(vocabulary))
    pieces = []
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(token_ids), capacity)):
            piece_tokens = token_ids[start : start + capacity]
            pieces.append(
                (doc_id, piece_index, start, len(piece_tokens), piece_tokens.tobytes())
            )
    return pieces


def count_sequences(rows: list, capacity: int) -> int:
    """Return the number of sequences, asserting that each is contiguous and within capacity."""
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        sequences[row.sequence_id].append(row)
    for pieces in sequences.values():
        *starts, end = accumulate((row.length for row in pieces), initial=0)
        assert [row.offset for row in pieces] == starts and end <= capacity
    return len(sequences)


def optimal_sequence_count(sizes: list[int], capacity: int) -> int:
    @cache
    def count_min_bins(remaining: tuple, loads: tuple) -> int:
        if not remaining:
            return len(loads)
        candidates = [
            (*loads[:i], load + remaining[0], *loads[i + 1 :])
            for i, load in enumerate((*loads, 0))
        ]
        return min(
            count_min_bins(remaining[1:], tuple(sorted(candidate)))
            for candidate in candidates
            if max(candidate) <= capacity
        )

    return count_min_bins(tuple(sizes), ())


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.integers(1, 20) | st.integers(4, 9), max_size=10), st.integers(20, 21)
)
def test_bin_completion_is_optimal_given_enough_steps(sizes, capacity):
    optimal_count = optimal_sequence_count(sizes, capacity)
    for bins in (
        pack_sizes(sizes, capacity, 10**6),
        improve_packing([[size] for size in sizes], capacity, 10**6),
    ):
        assert sorted(size for items in bins for size in items) == sorted(sizes)
        assert (
            all(sum(items) <= capacity for items in bins)
            and bin_count_lower_bound(sizes, capacity) <= len(bins) == optimal_count
        )


def test_bin_completion_beats_best_fit_and_falls_back_at_step_limit():
    sizes = [51, 27, 26, 23, 23] * 60
    assert len(best_fit_decreasing(sizes, 100)) == 110
    assert len(pack_sizes(sizes, 100, 100_000)) == sum(sizes) / 100 == 90
    fallback_bins = pack_sizes(sizes, 100, 5)
    assert len(fallback_bins) == 110 and sorted(
        size for items in fallback_bins for size in items
    ) == sorted(sizes)


@pytest.mark.parametrize(
    ("vocabulary", "by_word"),
    [(queries.VOCABULARY_FILE, True), ("byte_bpe_50k.json", False)],
)
def test_piece_token_ids_match_tokenizer_output(spark, vocabulary, by_word):
    rng = random.Random(1)
    fragments = [*"aBé'sİΣß7.̣́가  \x1c\x85\x00 \t\n\x0b\U0001f34e", "<|endoftext|>"]
    rows = (
        [(doc_id, "".join(rng.choices(fragments, k=25))) for doc_id in range(800)]
        + EDGE_CASE_ROWS
        + [(1, "a " * 15)]
    )
    actual_df = tokenize_into_pieces(
        make_documents_df(spark, rows),
        resolve_tokenizer_path(vocabulary),
        16,
        1,
        by_word,
    )
    assert_same_rows(actual_df, reference_pieces(rows, vocabulary, 16))


def test_by_word_mode_rejects_whitespace_preserving_tokenizer(spark):
    with pytest.raises(ValueError, match="keeps white space"):
        tokenize_into_pieces(
            make_documents_df(spark, []),
            resolve_tokenizer_path("byte_bpe_50k.json"),
            16,
            1,
            by_word=True,
        )


def test_each_valid_piece_is_packed_once_across_shards(spark):
    rng = random.Random(2)
    valid_rows = [
        (rng.choice([None, 7, doc_id]), 0, rng.randint(1, 50), "x", "y")
        for doc_id in range(600)
    ]
    invalid_rows = [(1, 1, length, "x", "y") for length in (None, 0, 51)]
    pieces_df = create_small_df(
        spark,
        valid_rows + invalid_rows,
        "doc_id long, piece int, length long, number string, offset string",
    )
    rows = with_sequences(pieces_df, 50, shard_pieces=200).collect()
    assert_same_rows(
        [row[:4] for row in rows if row.sequence_id is None],
        [row[:4] for row in invalid_rows],
    )
    packed_rows = [row for row in rows if row.sequence_id is not None]
    assert_same_rows([row[:4] for row in packed_rows], [row[:4] for row in valid_rows])
    assert count_sequences(packed_rows, 50) <= 1.05 * bin_count_lower_bound(
        [row.length for row in packed_rows], 50
    )


def test_provided_documents_pack_into_minimum_sequence_count(spark, small_dir):
    rows = queries.packed_sequences(spark, small_dir).collect()
    expected = reference_pieces(
        [(row["doc_id"], row["text"]) for row in read_provided_table(small_dir)],
        queries.VOCABULARY_FILE,
        4096,
    )
    assert_same_rows(
        [row[:5] for row in rows],
        [(*piece[:4], zlib.crc32(piece[4])) for piece in expected],
    )
    assert count_sequences(rows, 4096) == bin_count_lower_bound(
        [row.length for row in rows], 4096
    )


def test_assembled_sequences_preserve_all_pieces_without_broadcast_join(
    spark, without_broadcasts
):
    pieces_df = tokenize_into_pieces(
        make_documents_df(spark, EDGE_CASE_ROWS),
        resolve_tokenizer_path(queries.VOCABULARY_FILE),
        200,
        1,
    )
    actual = []
    for _, length, token_bytes, parts in assemble_sequences(
        with_sequences(pieces_df, 200)
    ).collect():
        assert [*(part.offset for part in parts), length] == [
            0,
            *accumulate(part.length for part in parts),
        ]
        assert len(token_bytes) == 4 * length <= 800
        actual += [
            (
                part.doc_id,
                part.start,
                bytes(token_bytes[4 * part.offset :][: 4 * part.length]),
            )
            for part in parts
        ]
    assert_same_rows(
        actual,
        [
            piece[::2]
            for piece in reference_pieces(EDGE_CASE_ROWS, queries.VOCABULARY_FILE, 200)
        ],
    )


def test_handles_empty_input(spark):
    packed_df = with_sequences(
        queries.tokenize_for_training(make_documents_df(spark, [])), 4096
    )
    assert packed_df.isEmpty() and assemble_sequences(packed_df).isEmpty()


def test_word_cache_bounds_memory_and_preserves_token_ids_when_full(monkeypatch):
    monkeypatch.setattr(tokens, "_MEMO_BYTES", 400_000)
    tokenizer_json = Path(resolve_tokenizer_path("word_bpe_49k.json")).read_text(
        encoding="utf-8"
    )
    # Synthetic words, all distinct.
    texts = pa.array(
        [" ".join(f"é{i}" for i in range(start, 20_000, 4)) for start in range(4)]
    )
    encoder = tokens._CachedWordEncoder(tokenizer_json)
    expected = tokens._TextEncoder(tokenizer_json).encode(texts)
    assert encoder.encode(pa.array(["", " "])) == [b"", b""]
    tracemalloc.start()
    matches_expected = [encoder.encode(texts) == expected for _ in range(2)]
    gc.collect()
    retained_bytes, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert all(matches_expected) and retained_bytes < 100_000
    assert encoder.memo_bytes <= 400_000 and 8_000 < len(encoder.memo) < 20_000
