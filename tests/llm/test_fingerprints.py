"""Tests for prefix hashing against direct string comparison."""

import random
from os.path import commonprefix

import pytest
from pyspark.sql.functions import col, lit

from shelfcast.llm.fingerprints import (
    HASH_BASES,
    PRIME,
    longest_common_extension,
    fingerprint,
    fingerprint_similarity,
    spans_equal,
)
from shelfcast.sources.workspace import create_small_df
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, random_text


@pytest.fixture(scope="module")
def compared(spark):
    rng = random.Random(4)

    def random_string(length_limit: int) -> str:
        return "".join(
            rng.choices("a\x00\U0010ffff", [8, 1, 1], k=rng.randrange(length_limit))
        )

    cases = []
    for _ in range(400):
        prefix = random_string(90)
        suffix = random_string(90)
        span_args = [rng.choice([0, 0, 1, 5, 70, 400, -1, None]) for _ in range(3)]
        cases.append(
            (
                prefix + random_string(4) + suffix,
                prefix + random_string(4) + suffix,
                *span_args,
            )
        )
    long_text = random_text(1, 60_000)
    cases += [
        (long_text + "x", long_text + "y", 0, 0, len(long_text)),
        (long_text, "ab" + long_text, 7, 9, 99),
        (None, "", 0, 0, 0),
    ]
    cases_df = create_small_df(
        spark, cases, "left string, right string, i int, j int, size int"
    )
    return (
        cases_df.select(
            "*",
            longest_common_extension("left", "right", col("i"), col("j")),
            spans_equal("left", "right", col("i"), col("j"), col("size")),
            fingerprint_similarity(fingerprint("left"), fingerprint("right")),
        )
        .fillna("")
        .collect()
    )


def test_common_extension_and_span_equality_match_direct_comparison(compared):
    for left, right, i, j, size, extension, is_equal, _ in compared:
        in_bounds = None not in (i, j) and 0 <= i <= len(left) and 0 <= j <= len(right)
        assert extension == (
            len(commonprefix([left[i:], right[j:]])) if in_bounds else 0
        )
        assert is_equal == (in_bounds and size is not None and 0 <= size <= extension)


def test_similarity_is_tight_lower_bound_on_prefix_suffix_overlap(compared):
    for left, right, *_, similarity in compared:
        overlap = len(commonprefix([left, right])) + len(
            commonprefix([left[::-1], right[::-1]])
        )
        overlap_ratio = (
            1
            if left == right
            else min(overlap, len(left), len(right)) / max(len(left), len(right))
        )
        assert overlap_ratio * 5 / 6 <= similarity <= overlap_ratio and (
            similarity == 1
        ) == (left == right)


def test_fingerprint_starts_with_length_and_polynomial_hashes(spark):
    rows = (
        make_documents_df(spark, EDGE_CASE_ROWS)
        .select("text", fingerprint("text"))
        .collect()
    )
    for text, actual in rows:
        hashes = [0] * len(HASH_BASES)
        for character in reversed(text or ""):
            hashes = [
                (acc * base + ord(character) + 1) % PRIME
                for acc, base in zip(hashes, HASH_BASES)
            ]
        assert actual.startswith(
            "".join(f"{value:08x}" for value in (len(text or ""), *hashes))
        )
    assert len({actual for _, actual in rows}) == len({text or "" for text, _ in rows})


def test_handles_null_fingerprint_and_empty_input(spark):
    null_similarity = fingerprint_similarity(
        fingerprint("text"), lit(None).cast("string")
    )
    assert (
        make_documents_df(spark, [(1, "a")]).select(null_similarity).first()[0] is None
    )
    assert make_documents_df(spark, []).select(null_similarity).collect() == []
