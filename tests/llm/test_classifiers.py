"""Tests for the quality, toxicity and language classifiers on held-out data and edge cases."""

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from shelfcast.llm import queries
from shelfcast.llm.labelled import sample_labelled_docs
from shelfcast.llm.language import fit_language_model
from shelfcast.llm.quality import QualitySettings, fit_quality_model
from shelfcast.llm.toxicity import ToxicitySettings, fit_toxicity_model
from shelfcast.llm.toxicity_features import FEATURES, FeatureExtractor
from shelfcast.sources.workspace import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_preserves_other_columns,
    make_documents_df,
    random_text,
    read_provided_table,
)
from tests.support import assert_same_rows

LABELS_SCHEMA = "doc_id long, mark int"
EDGE_CASE_LABELS = [(None, 1), (900, None), (901, 7), (904, 0), (904, 0), (5000, 1)]


@pytest.mark.parametrize(
    ("query", "table", "truth", "guess", "least_recall"),
    [
        (queries.quality_scores, "labels", "quality", "predicted", 0.85),
        (queries.toxicity_scores, "labels", "toxic", "predicted", 0.5),
        (queries.language_predictions, "documents", "lang", "lang_pred", 0.95),
    ],
    ids=["quality", "toxicity", "language"],
)
def test_held_out_accuracy_and_per_class_recall(
    spark, medium_dir, query, table, truth, guess, least_recall
):
    rows = query(spark, medium_dir).collect()
    assert len(rows) == len(read_provided_table(medium_dir))
    assert all(
        0 <= row.score <= 1
        and row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0)
        for row in rows
    )
    labels_by_id = {
        row["doc_id"]: row[truth] for row in read_provided_table(medium_dir, table)
    }
    pairs = [
        (labels_by_id[row.doc_id], row[guess])
        for row in rows
        if row.held_out and row.doc_id in labels_by_id
    ]
    assert np.mean([label == prediction for label, prediction in pairs]) > 0.9
    for target_class in {label for label, _ in pairs}:
        assert (
            np.mean(
                [
                    prediction == target_class
                    for label, prediction in pairs
                    if label == target_class
                ]
            )
            >= least_recall
        )


def test_labelled_sample_is_bounded_and_deduplicated(spark):
    long_text = random_text(1, 2_000)
    docs_df = make_documents_df(
        spark,
        [
            (1, "a"),
            (1, "a"),
            (2, None),
            (3, "c"),
            (None, "d"),
            (4, long_text),
            (5, f"{long_text} more"),
        ],
    )
    label_rows = [
        (1, 0),
        (1, 1),
        (2, 0),
        (2, 0),
        (2, 1),
        (3, None),
        (None, 1),
        (4, 1),
        (5, 1),
    ]
    labels_df = create_small_df(spark, label_rows, LABELS_SCHEMA)
    assert_same_rows(
        sample_labelled_docs(docs_df, labels_df, "mark", 10),
        [(1, 1, "a"), (2, 0, ""), (4, 1, long_text)],
    )
    assert sample_labelled_docs(docs_df, labels_df, "mark", 1).count() == 1


def test_quality_model_trains_across_shards_regardless_of_partitioning(spark):
    def make_repetitive_text(seed: int) -> str:
        return " ".join(
            f"{word} {word} {word}" for word in random_text(seed, 20).split()
        )

    rows = [
        (
            doc_id,
            random_text(doc_id, 60) if doc_id % 3 else make_repetitive_text(doc_id),
        )
        for doc_id in range(90)
    ] + EDGE_CASE_ROWS
    labels_df = create_small_df(
        spark,
        [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(90)] + EDGE_CASE_LABELS[:3],
        LABELS_SCHEMA,
    )
    settings = QualitySettings(shard_examples=30)
    train_dfs = (
        make_documents_df(spark, rows, 1),
        make_documents_df(spark, rows[::-1], 4),
    )
    model, repartitioned_model = (
        fit_quality_model(train_df, labels_df, "mark", settings)
        for train_df in train_dfs
    )
    np.testing.assert_allclose(model.weights, repartitioned_model.weights, atol=1e-5)
    result_df = model.accepted(
        make_documents_df(
            spark,
            [
                (1, random_text(1001, 50)),
                (2, make_repetitive_text(1002)),
                *EDGE_CASE_ROWS,
            ],
        )
    )
    accepted_rows = result_df.collect()
    assert {1, 903} <= {row.doc_id for row in accepted_rows} and 2 not in {
        row.doc_id for row in accepted_rows
    }
    assert_preserves_other_columns(result_df, accepted_rows)
    blank_rows = model.with_score(
        make_documents_df(spark, EDGE_CASE_ROWS[:3])
    ).collect()
    assert [row.score for row in blank_rows] == pytest.approx(
        [1 / (1 + math.exp(-model.weights[-1]))] * 3
    )


def test_toxicity_model_learns_out_of_lexicon_words_and_detects_obfuscation(spark):
    # "Grobnik" is a placeholder for an insult that is not in any lexicon.
    rows = [
        (doc_id, random_text(doc_id, 40) + (" grobnik" if doc_id % 4 == 0 else ""))
        for doc_id in range(240)
    ] + EDGE_CASE_ROWS
    labels_df = create_small_df(
        spark,
        [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(240)] + EDGE_CASE_LABELS,
        LABELS_SCHEMA,
    )
    model = fit_toxicity_model(
        make_documents_df(spark, rows),
        labels_df,
        "mark",
        ToxicitySettings(trees=3, depth=2),
    )
    test_rows = [
        (1, f"{random_text(1001, 40)} GR0BN1K"),
        (2, f"grobniks {random_text(1002, 40)}"),
        (3, random_text(1003, 40)),
        *EDGE_CASE_ROWS,
    ]
    result_df = model.with_score(make_documents_df(spark, test_rows))
    scored_rows = result_df.collect()
    assert len(scored_rows) == len(test_rows) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert {row.doc_id for row in scored_rows if row.score >= 0.5} == {1, 2}
    assert_preserves_other_columns(result_df, scored_rows, ("score",))
    assert model.with_score(make_documents_df(spark, [])).isEmpty()


def test_toxicity_features_match_hand_computed_values():
    extractor = FeatureExtractor((np.zeros(0, np.uint64), np.zeros(0, np.int8)))
    toxic_features, empty_features, pronoun_features = extractor.read(
        pa.array(["YOU big 1diot, sooo!", "", "you"])
    ).to_pylist()
    expected = dict.fromkeys(FEATURES, 0) | {
        **dict.fromkeys(("tier_1_hits", "tier_1_peak", "insult_hits"), 1),
        **dict.fromkeys(
            (
                "tier_1_density",
                "tier_1_variety",
                "insult_density",
                "second_person_density",
            ),
            1 / 4,
        ),
        **dict.fromkeys(("exclamation_rate", "lookalike_rate", "stretch_rate"), 1 / 4),
        **{
            "second_person_proximity": 1 / 2,
            "capital_rate": 3 / 20,
            "punctuation_rate": 2 / 20,
            "words": 4,
        },
    }
    assert dict(zip(FEATURES, toxic_features, strict=True)) == pytest.approx(expected)
    assert (
        not any(empty_features)
        and not pronoun_features[FEATURES.index("second_person_proximity")]
    )


def test_padding_does_not_dilute_variety_or_peak_features():
    extractor = FeatureExtractor((np.zeros(0, np.uint64), np.zeros(0, np.int8)))
    padded_features, next_doc_features = extractor.read(
        pa.array([f"idiot moron idiot {'la ' * 996} fool", "jerk"])
    ).to_pylist()
    feature_indices = [
        FEATURES.index(f"tier_1_{suffix}")
        for suffix in ("hits", "density", "variety", "peak")
    ]
    assert [padded_features[index] for index in feature_indices] == pytest.approx(
        [4, 4 / 1000, 3 / 4, 3]
    )
    assert [next_doc_features[index] for index in feature_indices] == [1, 1, 1, 1]


def test_models_return_defaults_without_training_examples(spark):
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS)
    empty_df = make_documents_df(spark, [])
    labels_df = create_small_df(spark, EDGE_CASE_LABELS, LABELS_SCHEMA)
    assert {
        row.score
        for row in fit_quality_model(empty_df, labels_df, "mark")
        .with_score(docs_df)
        .collect()
    } == {0.5}
    for train_df in (empty_df, docs_df):
        assert {
            row.score
            for row in fit_toxicity_model(train_df, labels_df, "mark")
            .with_score(docs_df)
            .collect()
        } == {0.0}
    untrained_model = fit_language_model(docs_df.withColumn("lang", lit(None)))
    assert {
        (row.lang_pred, row.score)
        for row in untrained_model.with_language(docs_df).collect()
    } == {("und", 0.0)}
    assert (
        fit_language_model(empty_df.withColumn("lang", lit("en")))
        .with_language(empty_df)
        .isEmpty()
    )


def test_language_posteriors_match_reference_naive_bayes(spark):
    def count_ngrams(text: str) -> Counter:
        return Counter(
            f"{text} "[start : start + size]
            for size in (1, 2)
            for start in range(len(text) + 2 - size)
        )

    train_texts = {"xx": ["abba cab", "bab"], "yy": ["жук cac"]}
    rows = [
        (text, language) for language, texts in train_texts.items() for text in texts
    ]
    train_df = create_small_df(
        spark,
        [*rows, (None, "zz"), ("12", "zz"), ("abab", None)],
        "text string, lang string",
    )
    result_df = fit_language_model(train_df, max_ngram=2, smoothing=0.5).with_language(
        make_documents_df(
            spark, [(1, "CA, 7 ba!"), (2, "ЖУК"), (3, "12 + 3"), *EDGE_CASE_ROWS]
        )
    )
    joint_likelihoods = {}
    for language, texts in train_texts.items():
        counts = sum(map(count_ngrams, texts), Counter())
        likelihoods = (
            ((counts[ngram] + 0.5) / (counts.total() + 2**16)) ** n
            for ngram, n in count_ngrams("ca ba").items()
        )
        joint_likelihoods[language] = len(texts) * math.prod(likelihoods)
    scored_rows = result_df.collect()
    predictions = {row.doc_id: (row.lang_pred, row.score) for row in scored_rows}
    assert (
        predictions[1]
        == (
            "xx",
            pytest.approx(
                joint_likelihoods["xx"] / sum(joint_likelihoods.values()), rel=1e-4
            ),
        )
        and predictions[2][0] == "yy"
    )
    assert {predictions[doc_id] for doc_id in (3, 900, 901, 902)} == {
        ("und", 0.0)
    } and len(scored_rows) == 3 + len(EDGE_CASE_ROWS)
    assert_preserves_other_columns(result_df, scored_rows, ("lang_pred", "score"))
