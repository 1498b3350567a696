"""Tests for the command-line interface of the corpus operators."""

from shelfcast.cli import build_parser, main
from shelfcast.llm.__main__ import JOBS
from tests.llm.corpus import read_provided_table


def test_every_job_has_a_cli_command():
    parser = build_parser(JOBS)
    assert [parser.parse_args([name, "data"]).job for name in JOBS] == list(JOBS)


def test_command_writes_result(spark, small_dir, tmp_path):
    result_path = str(tmp_path / "result")
    main(["document_fingerprints", small_dir, "--result", result_path], JOBS)
    texts = {row["doc_id"]: row["text"] for row in read_provided_table(small_dir)}
    fingerprints = dict(spark.read.parquet(result_path).collect())
    assert fingerprints.keys() == texts.keys() and len(
        set(fingerprints.values())
    ) == len(set(texts.values()))
