"""Language identification using multinomial naive Bayes over hashed character n-grams.

Each task pre-aggregates n-gram counts per language, so only counts are shuffled, however skewed the
languages are. The log-probability matrix is broadcast, and each block of texts is scored by multiplying
its sparse count matrix by that matrix.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, isnotnull, lit

from shelfcast.llm.arrays import SparseCounts
from shelfcast.llm.texts import (
    TextBlock,
    make_block_udf,
    split_batches,
    lower_code,
    sanitize_text,
    word_kind,
)
from shelfcast.sources.workspace import materialize

UNDETERMINED_LANGUAGE = "und"
MAX_MODEL_CELLS = 1 << 25
_MAX_BUFFERED_LANGUAGES = 64
_SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: languages in alphabetical order, each with a log prior and a row of log-probabilities."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    max_ngram: int
    bits: int

    def with_language(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred``, the most likely language of each full text, and ``score``, its posterior probability.

        Null texts and texts without letters get ``und`` with score 0, as do all texts if the model is
        empty. Ties are broken alphabetically. Rows are scored independently, so duplicate rows and null ids
        need no special handling. Existing ``lang_pred`` and ``score`` columns are overwritten; others are preserved.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(self))
        prediction = make_block_udf(
            partial(_predict_languages, broadcast_model),
            "struct<language: string, score: double>",
        )(sanitize_text())
        return docs.withColumns(
            {"lang_pred": prediction["language"], "score": prediction["score"]}
        )


def fit_language_model(
    docs: DataFrame, max_ngram: int = 3, bits: int = 17, smoothing: float = 0.1
) -> LanguageModel:
    """Fit a model on the n-gram counts of ``text`` per ``lang``, skipping null languages and texts without letters.

    Duplicate rows are counted each time. Raises ``ValueError`` before collecting the counts if there are
    more than ``MAX_MODEL_CELLS >> bits`` languages; reduce ``bits`` to support more.
    """
    labelled_docs = docs.filter(isnotnull("lang")).select(
        col("lang").cast("string"), sanitize_text().alias("text")
    )
    partial_counts = labelled_docs.mapInArrow(
        lambda batches: _aggregate_ngram_counts(batches, max_ngram, bits),
        "lang string, feature int, count long",
    )
    counts = materialize(
        partial_counts.groupBy("lang", "feature").agg(F.sum("count").alias("count"))
    )
    max_languages = MAX_MODEL_CELLS >> bits
    languages = sorted(
        row.lang
        for row in counts.filter(col("feature") == 1 << bits).take(max_languages + 1)
    )
    if len(languages) > max_languages:
        raise ValueError(
            f"More than {max_languages} languages do not fit a model of {bits} bits."
        )

    language_idx = array_position(lit(languages).cast("array<string>"), col("lang")) - 1
    rows, features, values = (
        counts.select(language_idx.cast("int"), "feature", "count").toArrow().columns
    )
    matrix = np.zeros((len(languages), (1 << bits) + 1), np.float32)
    matrix[rows.to_numpy(), features.to_numpy()] = values.to_numpy()
    doc_counts = matrix[:, -1]
    smoothed_counts = matrix[:, :-1] + np.float32(smoothing)
    log_probabilities = np.log(
        smoothed_counts / smoothed_counts.sum(axis=1, keepdims=True)
    )
    # Ignore n-grams unseen in training, which would otherwise favor the language with the least text.
    log_probabilities[:, ~matrix[:, :-1].any(axis=0)] = 0
    return LanguageModel(
        languages,
        np.log(doc_counts / doc_counts.sum()),
        log_probabilities,
        max_ngram,
        bits,
    )


def _letter_code(character: str) -> int:
    return (
        lower_code(character)
        if word_kind(character) and not character.isdigit()
        else _SPACE
    )


def _count_ngrams(
    texts: pa.Array, max_ngram: int, bits: int
) -> tuple[SparseCounts, np.ndarray]:
    """Return n-gram counts over lowercased letters and collapsed spaces, and whether each text has a letter."""
    block = TextBlock(texts)
    codes = block.mapped(_letter_code, np.uint32)
    keep_mask = codes != _SPACE
    keep_mask[1:] |= codes[:-1] != _SPACE
    text_idx = np.repeat(np.arange(block.size, dtype=np.uint32), block.lengths + 1)[
        keep_mask
    ]
    codes = codes[keep_mask].astype(np.uint64)
    hashes = codes * _HASH_MULTIPLIER
    rows, ngram_hashes = [text_idx], [hashes]
    for shift in range(1, max_ngram):
        hashes = (hashes[:-1] + codes[shift:]) * _HASH_MULTIPLIER
        in_same_text = text_idx[:-shift] == text_idx[shift:]
        rows.append(text_idx[shift:][in_same_text])
        ngram_hashes.append(hashes[in_same_text])
    has_letter = np.logical_or.reduceat(
        block.mapped(str.isalpha, bool), block.bounds[:-1]
    )
    return (
        SparseCounts(
            np.concatenate(rows), np.concatenate(ngram_hashes), block.size, bits
        ),
        has_letter,
    )


def _aggregate_ngram_counts(
    batches: Iterable[pa.RecordBatch], max_ngram: int, bits: int
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's counts per language and feature. The extra feature ``1 << bits`` holds the document count."""
    totals = defaultdict(lambda: np.zeros((1 << bits) + 1, np.int64))

    def flush() -> Iterator[pa.RecordBatch]:
        while totals:
            language, counts = totals.popitem()
            features = np.flatnonzero(counts).astype(np.int32)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(features)),
                    "feature": features,
                    "count": counts[features],
                }
            )

    for batch in split_batches(batches):
        ngrams, has_letter = _count_ngrams(batch["text"], max_ngram, bits)
        languages = batch["lang"].to_pylist()
        for row in np.flatnonzero(has_letter):
            row_slice = slice(*ngrams.bounds[row : row + 2])
            language_totals = totals[languages[row]]
            language_totals[ngrams.features[row_slice]] += ngrams.counts[row_slice]
            language_totals[-1] += 1
            if len(totals) > _MAX_BUFFERED_LANGUAGES:
                yield from flush()
    yield from flush()


def _predict_languages(shared: Broadcast, texts: pa.Array) -> list[tuple[str, float]]:
    model = shared.value
    if not model["languages"]:
        return [(UNDETERMINED_LANGUAGE, 0.0)] * len(texts)
    ngrams, has_letter = _count_ngrams(texts, model["max_ngram"], model["bits"])
    log_joint = model["log_priors"][:, None] + np.array(
        [
            np.bincount(
                ngrams.rows, log_probs[ngrams.features] * ngrams.counts, len(texts)
            )
            for log_probs in model["log_probabilities"]
        ]
    )
    posteriors = 1 / np.exp(log_joint - log_joint.max(axis=0)).sum(axis=0)
    return [
        (
            (model["languages"][best_idx], posterior)
            if is_scorable
            else (UNDETERMINED_LANGUAGE, 0.0)
        )
        for best_idx, posterior, is_scorable in zip(
            log_joint.argmax(axis=0), posteriors.tolist(), has_letter
        )
    ]
