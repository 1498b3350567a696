"""Tests for license notice detection against a naive phrase search and a reference edit distance."""

import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm import queries
from shelfcast.llm.licenses import LicenseNotice, NoticeScanner, with_license_notices
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_preserves_other_columns,
    make_documents_df,
    edit_distance_row,
    random_text,
    read_provided_table,
)

LICENSE_PHRASES = {
    ("mit", "license"): "mit",
    ("apache", "license"): "apache",
    ("general", "public", "license"): "gpl",
}


def reference_license_scan(doc_id: int, text: str | None) -> tuple:
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    matches = [
        (start, label)
        for start in range(len(words))
        for phrase, label in LICENSE_PHRASES.items()
        if tuple(words[start : start + len(phrase)]) == phrase
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        doc_id,
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_exact_matches_agree_with_naive_phrase_search(spark, medium_dir, tmp_path):
    edge_case_texts = [
        "MIT License MIT--license_mit\nLICENSE",
        "permit license, mit licenses, mit license, mit licence mit license",
        "apache apache license general public general public license",
        random_text(1, 30_000) + " (Apache License)",
    ]
    rows = (
        [(row["doc_id"], row["text"]) for row in read_provided_table(medium_dir)]
        + EDGE_CASE_ROWS
        + list(enumerate(edge_case_texts, -9))
    )
    make_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    actual = queries.license_scan(spark, str(tmp_path)).collect()
    assert sorted((row[:6] for row in actual), key=repr) == sorted(
        (reference_license_scan(*row) for row in rows), key=repr
    )
    for row in actual:
        assert set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        assert 0 <= row.score <= 1 and bool(row.score) == bool(row.labels)


def test_misspelled_notices_are_reported_with_spans(spark):
    text = "Où? See the GNU Genral Public Licence; © Apache  Lic3nse. Not an apple license."
    result_df = with_license_notices(make_documents_df(spark, [(1, text)]))
    [row] = result_df.collect()
    actual = [
        (notice.label, text[notice.start : notice.end], notice.word, notice.edits)
        for notice in row.notices
    ]
    assert actual == [
        ("gpl", "Genral Public Licence", 4, 2),
        ("apache", "Apache  Lic3nse", 8, 1),
    ]
    assert_preserves_other_columns(result_df, [row], ("n_words", "notices"))


@settings(max_examples=400, deadline=None)
@given(st.lists(st.text("abc", min_size=1, max_size=4), max_size=7), st.integers(0, 2))
def test_finds_word_span_with_minimum_edit_distance(words, max_edits):
    phrase = "abc cab"
    [(_, matches)] = NoticeScanner([LicenseNotice("x", phrase, max_edits)]).scan(
        pa.array([" ".join(words)])
    )
    spans = [
        " ".join(words[start:end])
        for end in range(len(words) + 1)
        for start in range(end)
    ]
    min_distance = min(
        (edit_distance_row(phrase, span, False)[-1] for span in spans),
        default=len(phrase),
    )
    assert min((match[5] for match in matches), default=None) == (
        min_distance if min_distance <= max_edits else None
    )


def test_handles_empty_input_and_rejects_excessive_max_edits(spark):
    assert with_license_notices(make_documents_df(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="cannot allow"):
        NoticeScanner([LicenseNotice("x", "ab", 2)])
