"""Tests for substring deduplication against a brute-force sliding-window reference."""

import hashlib
import os
import random
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm import queries
from shelfcast.llm.repeats import remove_duplicate_substrings
from shelfcast.llm.suffix_arrays import longest_previous_factors
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    random_text,
    read_provided_table,
)
from tests.support import assert_same_rows


def reference_remove_repeats(rows: list[tuple], length: int) -> list[tuple]:
    docs = [
        (doc_id, float("inf") if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    first_seen = {}
    for _, position, data in sorted(docs, key=lambda doc: doc[1]):
        for start in range(len(data) - length + 1):
            first_seen.setdefault(data[start : start + length], position)
    results = []
    for doc_id, position, data in docs:
        removed_mask = np.zeros(len(data), bool)
        for start in range(len(data) - length + 1):
            if first_seen[data[start : start + length]] < position:
                removed_mask[start : start + length] = True
        removed_runs = [
            list(run)
            for is_removed, run in groupby(
                range(len(data)), removed_mask.tolist().__getitem__
            )
            if is_removed
        ]
        retained_bytes = np.frombuffer(data, np.uint8)[~removed_mask].tobytes()
        results.append(
            (
                doc_id,
                len(data),
                [(run[0], run[-1] + 1) for run in removed_runs],
                retained_bytes,
            )
        )
    return results


def run_repeat_removal(spark, rows: list[tuple], **options) -> list[tuple]:
    result_rows = remove_duplicate_substrings(
        make_documents_df(spark, rows), **options
    ).collect()
    assert all(row.text == row.kept.decode(errors="replace") for row in result_rows)
    return [
        (row.doc_id, row.n_bytes, list(map(tuple, row.removed)), bytes(row.kept))
        for row in result_rows
    ]


@settings(deadline=None)
@given(st.text("\x00ab", min_size=6, max_size=40), st.integers(1, 6), st.randoms())
def test_longest_previous_factors_match_brute_force(text, depth, rng):
    starts = range(len(text) - depth + 1)
    positions = [rng.randrange(8) for _ in starts]

    def common_prefix_length(i: int, j: int) -> int:
        return len(os.path.commonprefix([text[i : i + depth], text[j : j + depth]]))

    expected = [
        max(
            (common_prefix_length(a, b) for b in starts if positions[b] < positions[a]),
            default=0,
        )
        for a in starts
    ]
    data = np.frombuffer(text.encode(), np.uint8)
    assert (
        longest_previous_factors(
            data, np.array(starts), np.array(positions), depth
        ).tolist()
        == expected
    )


@pytest.mark.parametrize(
    "options",
    [{}, {"max_variants": 0, "shard_bytes": 20_000}],
    ids=["plain", "crowded"],
)
def test_edge_cases_and_frequent_passages_match_reference(spark, options):
    passage = random_text(1, 40)
    line = random_text(2, 5)
    rows = [
        (
            doc_id,
            f"{random_text(doc_id, 9)} {line} {random_text(-doc_id, doc_id % 3)} {passage}",
        )
        for doc_id in range(3, 60)
    ]
    rows += [
        (70, "=" * 500),
        (71, "=" * 49),
        (72, "=" * 50),
        (73, "ab" * 90 + "=" * 77),
        (74, "ba" * 30),
    ]
    rows += [
        (75, passage[:49]),
        (76, passage[1:51] + passage[100:150]),
        (2, passage[60:120] * 3),
    ]
    rows += [(77, "é" * 24 + "xè"), (78, "é" * 24 + "xê"), *EDGE_CASE_ROWS]
    assert_same_rows(
        run_repeat_removal(spark, rows, **options), reference_remove_repeats(rows, 50)
    )


def test_multiple_shards_per_task_match_reference(spark, monkeypatch):
    monkeypatch.setattr("shelfcast.llm.workers.MAX_TASKS", 3)
    rows = [
        (doc_id, f"{random_text(doc_id, 12)} {random_text(100 + doc_id % 7, 20)}")
        for doc_id in range(60)
    ]
    assert_same_rows(
        run_repeat_removal(spark, rows, shard_bytes=1_000),
        reference_remove_repeats(rows, 50),
    )


def test_dense_overlaps_with_short_window_match_reference(spark):
    rng = random.Random(5)
    rows = [
        (rng.randrange(60), "".join(rng.choices("ab", k=rng.randrange(40))))
        for _ in range(80)
    ]
    assert_same_rows(
        run_repeat_removal(spark, rows, length=9, max_variants=20),
        reference_remove_repeats(rows, 9),
    )


def test_provided_documents_match_reference_with_single_file_scan(spark, small_dir):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, retained_bytes in reference_remove_repeats(
            [(row["doc_id"], row["text"]) for row in read_provided_table(small_dir)], 50
        )
    ]
    result_df = queries.repeated_passages(spark, small_dir)
    assert_same_rows(result_df, expected)
    final_plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Initial Plan")[0]
    )
    assert final_plan.count("FileScan") == 1


@pytest.mark.parametrize("rows", [[], [(1, None)]], ids=["no rows", "no text"])
def test_handles_empty_input_and_null_text(spark, rows):
    assert run_repeat_removal(spark, rows) == reference_remove_repeats(rows, 50)
