"""Tests for benchmark decontamination against a reference edit distance implementation."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm import queries
from shelfcast.llm.decontamination import (
    edit_distances,
    with_leaks,
    remove_contaminated_docs,
)
from shelfcast.sources.workspace import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_preserves_other_columns,
    make_documents_df,
    edit_distance_row,
    random_text,
    read_provided_table,
    replace_words,
)
from tests.support import assert_same_rows

ITEMS_SCHEMA = "item_id long, text string"


@settings(deadline=None)
@given(
    st.text("abc", min_size=1, max_size=90), st.text("abcd", max_size=90), st.booleans()
)
def test_bit_parallel_edit_distances_match_reference(pattern, text, anchored):
    assert (
        edit_distances(pattern, text, anchored)
        == edit_distance_row(pattern, text, not anchored)[1:]
    )


@pytest.mark.parametrize(
    "block_bytes", [1 << 20, 150], ids=["one block", "several blocks"]
)
def test_finds_all_leaks_within_edit_distance_threshold(spark, block_bytes):
    rng = random.Random(3)
    items, texts = (
        [rng.choices("abc", k=rng.randint(4, max_words)) for _ in range(14)]
        for max_words in (16, 60)
    )
    expected = [
        (doc_id, item_id, edits)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (edits := min(edit_distance_row(item, text, True))) <= len(item) // 5
    ]
    benchmark_df = create_small_df(spark, enumerate(map(" ".join, items)), ITEMS_SCHEMA)
    rows = with_leaks(
        make_documents_df(spark, enumerate(map(" ".join, texts))),
        benchmark_df,
        block_bytes=block_bytes,
    ).collect()
    assert_same_rows(
        [(row.doc_id, leak.item_id, leak.edits) for row in rows for leak in row.leaks],
        expected,
    )
    for row in rows:
        for leak in row.leaks:
            matched_words = row.text[leak.start : leak.end].split()
            assert (
                edit_distance_row(items[leak.item_id], matched_words, False)[-1]
                == leak.edits
            )


def test_removes_fuzzy_matches_and_keeps_edge_case_rows(spark):
    item = random_text(1, 20) + " été"
    cjk_item = "今天的天气非常好所以我们去公园散步"
    benchmark_df = create_small_df(
        spark,
        [(1, item), (1, item), (None, cjk_item), (3, None), (4, ""), (5, "the end")],
        ITEMS_SCHEMA,
    )
    contaminated_rows = [
        (1, f"{random_text(2, 30_000)} {item}"),
        (2, "!!\n".join(item.upper().split())),
        (3, replace_words(item, [0, 5, 10, 15])),
        (None, "他说" + cjk_item.replace("非常", "很")),
    ]
    clean_rows = [
        (4, replace_words(item, [0, 4, 8, 12, 16])),
        (5, "the end"),
        *EDGE_CASE_ROWS,
    ]
    result_df = remove_contaminated_docs(
        make_documents_df(spark, contaminated_rows + clean_rows), benchmark_df
    )
    rows = result_df.collect()
    assert_same_rows([row[:2] for row in rows], clean_rows)
    assert_preserves_other_columns(result_df, rows)


def test_handles_empty_benchmark_or_corpus(spark):
    for items in ([], [(1, None)]):
        assert remove_contaminated_docs(
            make_documents_df(spark, EDGE_CASE_ROWS),
            create_small_df(spark, items, ITEMS_SCHEMA),
        ).count() == len(EDGE_CASE_ROWS)
    assert with_leaks(
        make_documents_df(spark, []),
        create_small_df(spark, [(1, random_text(1, 9))], ITEMS_SCHEMA),
    ).isEmpty()


def test_provided_documents_with_verbatim_items_are_flagged(spark, medium_dir):
    items = [row["text"] for row in read_provided_table(medium_dir, "benchmark")]
    verbatim_ids = {
        row["doc_id"]
        for row in read_provided_table(medium_dir)
        if any(item in row["text"] for item in items)
    }
    flagged_ids = {
        row.doc_id
        for row in queries.benchmark_leaks(spark, medium_dir)
        .filter("contaminated")
        .collect()
    }
    assert (
        verbatim_ids
        and verbatim_ids <= flagged_ids
        and len(flagged_ids) <= 1.2 * len(verbatim_ids)
    )
