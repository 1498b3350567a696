"""Tests for near-duplicate grouping against brute-force pairwise Jaccard similarity."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from shelfcast.llm import queries
from shelfcast.llm.components import connected_components
from shelfcast.llm.minhash import MinHash
from shelfcast.llm.near_duplicates import (
    find_near_duplicate_groups,
    remove_near_duplicates,
)
from shelfcast.sources.workspace import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_preserves_other_columns,
    make_documents_df,
    random_text,
    read_provided_table,
    replace_words,
)
from tests.support import assert_same_rows


def shingles(text: str | None) -> set:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def reference_connected_components(edges: list[tuple]) -> dict:
    components = {}
    for edge in edges:
        merged = set().union(*(components.get(node, {node}) for node in edge))
        components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def reference_near_duplicates(rows: list[tuple]) -> list[tuple]:
    doc_shingles = [(doc_id, shingles(text)) for doc_id, text in rows]
    pairs = combinations(
        [
            (doc_id, shingle_set)
            for doc_id, shingle_set in doc_shingles
            if shingle_set and doc_id is not None
        ],
        2,
    )
    group_ids = reference_connected_components(
        [(a, b) for (a, x), (b, y) in pairs if 7 * len(x & y) >= 3 * (len(x) + len(y))]
    )
    return [
        (
            doc_id,
            len(shingle_set),
            group_ids.get(doc_id, doc_id),
            group_ids.get(doc_id, doc_id) == doc_id,
        )
        for doc_id, shingle_set in doc_shingles
    ]


def test_groups_match_brute_force_reference(spark):
    rng = random.Random(1)
    base_text = random_text(1, 100)
    words = random_text(2, 400).split()
    variants = [
        replace_words(base_text, rng.sample(range(0, 100, 7), rng.randint(0, 6)))
        for _ in range(120)
    ]
    chain = [" ".join(words[start : start + 100]) for start in range(0, 300, 10)]
    at_threshold = [" ".join(random_text(3, 104).split()[:size]) for size in (104, 79)]
    below_threshold = [
        " ".join(random_text(4, 104).split()[:size]) for size in (104, 78)
    ]
    short_texts = [
        "a b",
        "A\x0bB",
        "a b",
        "a b c",
        "É",
        "é",
        "a a a a a",
        "a a a a a a a",
    ]
    texts = variants + chain + at_threshold + below_threshold + short_texts
    rows = [
        *zip(rng.sample(range(800), len(texts)), texts),
        *EDGE_CASE_ROWS,
        (950, random_text(906, 30)),
    ]
    assert_same_rows(
        find_near_duplicate_groups(make_documents_df(spark, rows), block_size=8),
        reference_near_duplicates(rows),
    )


def test_provided_documents_match_reference(spark, small_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_provided_table(small_dir)]
    assert_same_rows(
        queries.near_duplicates(spark, small_dir), reference_near_duplicates(rows)
    )


def test_keeps_one_document_per_group(spark):
    text = random_text(1, 100)
    result_df = remove_near_duplicates(
        make_documents_df(
            spark, [(3, text), (2, replace_words(text, [9])), *EDGE_CASE_ROWS]
        )
    )
    rows = result_df.collect()
    assert_same_rows(
        [row[:2] for row in rows], [(2, replace_words(text, [9])), *set(EDGE_CASE_ROWS)]
    )
    assert_preserves_other_columns(result_df, rows)


def test_deduplication_matches_reference_without_broadcast_join(
    spark, without_broadcasts
):
    words = random_text(2, 300).split()
    chain = [
        (start, " ".join(words[start : start + 100])) for start in range(0, 200, 10)
    ]
    rows = [
        *chain,
        (500, random_text(3, 50)),
        (501, random_text(3, 50)),
        (502, random_text(4, 50)),
        (503, None),
    ]
    expected = [
        (doc_id,)
        for doc_id, _, _, is_canonical in reference_near_duplicates(rows)
        if is_canonical
    ]
    assert_same_rows(
        remove_near_duplicates(make_documents_df(spark, rows)).select("doc_id"),
        expected,
    )


def test_handles_empty_input(spark):
    assert remove_near_duplicates(make_documents_df(spark, [])).isEmpty()


def test_sketch_distances_at_threshold_match_theory():
    minhash = MinHash()
    word_lists = [random_text(seed, 104).split() for seed in range(500)]
    signatures = [
        minhash.signatures(pa.array(" ".join(words[:size]) for words in word_lists))
        for size in (104, 79)
    ]
    (left_sketches, right_sketches), (left_bands, right_bands) = (
        [np.array(side[name].to_pylist()).view(np.uint64) for side in signatures]
        for name in ("sketch", "bands")
    )
    distances = np.bitwise_count(left_sketches ^ right_sketches).sum(axis=1)
    assert np.mean(1 + 512 / (4 * 240) * np.log(1 - distances / 256)) == pytest.approx(
        0.75, abs=0.01
    )
    assert distances.max() < minhash.max_sketch_distance
    assert (left_bands == right_bands).mean() == pytest.approx(0.75**5, abs=0.01)
    assert (left_bands == right_bands).sum(axis=1).std() == pytest.approx(
        np.sqrt(48 * 0.237 * 0.763), rel=0.15
    )


@pytest.mark.parametrize("task_links", [4, 1000])
def test_connected_components_match_reference_on_random_graph(spark, task_links):
    rng = random.Random(2)
    edges = [(rng.randrange(-40, 40), rng.randrange(-40, 40)) for _ in range(55)]
    expected = [
        pair
        for pair in reference_connected_components(edges).items()
        if pair[0] != pair[1]
    ]
    actual_df = connected_components(
        create_small_df(spark, [*edges, (None, 3)], "a long, b long"), task_links
    )
    assert_same_rows(actual_df, expected)
