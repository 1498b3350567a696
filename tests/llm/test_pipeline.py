"""Tests that each corpus pipeline stage is applied to the output of the previous stage."""

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from shelfcast.sources.workspace import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    random_text,
    replace_words,
)

BENCHMARK_TEXT = random_text(500, 25)
# Fake email address used only for testing.
EMAIL_ADDRESS = "jo.doe@mail.example.com"
CLEAN_DOCS = {doc_id: random_text(doc_id, 80) for doc_id in range(60)}
LOW_QUALITY_DOCS = {
    doc_id: " | ".join(random_text(doc_id, 40).upper().split())
    for doc_id in range(100, 130)
}
INJECTED_DOCS = {
    200: CLEAN_DOCS[3],
    201: replace_words(CLEAN_DOCS[4], [40]),
    202: f"{random_text(202, 50)} {BENCHMARK_TEXT}",
    203: f"{random_text(203, 50)} {EMAIL_ADDRESS}",
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    docs_df = make_documents_df(
        spark,
        [
            *CLEAN_DOCS.items(),
            *LOW_QUALITY_DOCS.items(),
            *INJECTED_DOCS.items(),
            *EDGE_CASE_ROWS,
        ],
    )
    labels = [
        (doc_id, int(doc_id in CLEAN_DOCS))
        for doc_id in (*CLEAN_DOCS, *LOW_QUALITY_DOCS)
    ]
    docs_df.withColumn("n_chars", length("text").cast("long")).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    create_small_df(spark, labels, "doc_id long, quality int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    create_small_df(
        spark, [(1, BENCHMARK_TEXT)], "item_id long, text string"
    ).write.parquet(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


def test_stages_filter_redact_and_pack_in_order(spark, folder, monkeypatch):
    stage_inputs = []

    def record_input(stage):
        def wrapper(session, docs_df, sf_dir):
            stage_inputs.append(docs_df)
            return stage(session, docs_df, sf_dir)

        return wrapper

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, record_input(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    packed_rows = corpus_pipeline.run(spark, folder).collect()
    assert all(docs_df.dtypes == stage_inputs[0].dtypes for docs_df in stage_inputs)

    rows_by_stage = [docs_df.collect() for docs_df in stage_inputs]
    ids_by_stage = [
        {row.doc_id for row in stage_rows}
        & {*CLEAN_DOCS, *LOW_QUALITY_DOCS, *INJECTED_DOCS}
        for stage_rows in rows_by_stage
    ]
    assert [
        before - after for before, after in zip(ids_by_stage, ids_by_stage[1:])
    ] == [set(LOW_QUALITY_DOCS), {200, 201}, {202}, set()]
    [redacted_row] = set(rows_by_stage[4]) - set(rows_by_stage[3])
    assert (
        redacted_row.doc_id == 203
        and EMAIL_ADDRESS not in redacted_row.text
        and redacted_row.n_chars == len(redacted_row.text)
    )
    packed_doc_ids = [row.doc_id for row in packed_rows if row.piece == 0]
    assert sorted(packed_doc_ids, key=repr) == sorted(
        (row.doc_id for row in rows_by_stage[4]), key=repr
    )
    assert all(
        len(row.ids) == 4 * row.length and row.offset + row.length <= 4096
        for row in packed_rows
    )


def test_quality_stage_handles_empty_input(spark, folder):
    assert corpus_pipeline.keep_good_quality(
        spark, make_documents_df(spark, []), folder
    ).isEmpty()
