"""Text quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

Tokens are case-sensitive, punctuation runs count as tokens, and a token that repeats the previous one is
replaced by a special repeat token, since all three signal low-quality text. Feature values are the square
root of each n-gram's relative frequency, so long and short texts carry equal weight.

Training hash-partitions the examples into shards by id. In each round, every shard applies
follow-the-regularised-leader updates (McMahan et al. 2013) to the shared state, and Spark averages the
results. The model is therefore independent of the cluster configuration and of row order.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from shelfcast.llm.arrays import RollingHash, SparseCounts, split_by_budget
from shelfcast.llm.labelled import sample_labelled_docs
from shelfcast.llm.texts import (
    BLOCK_BYTES,
    GAP,
    SYMBOL,
    TextBlock,
    Words,
    make_block_udf,
    sanitize_text,
    word_kind,
)
from shelfcast.llm.workers import unique_column_name, partition_by_group
from shelfcast.sources.workspace import materialize

QUALITY_THRESHOLD = 0.3
_REPEATED_TOKEN_HASH = 0


@dataclass(frozen=True)
class QualitySettings:
    """Feature and training hyperparameters. Training uses at most ``max_examples`` labelled documents."""

    max_ngram: int = 2
    bits: int = 20
    max_examples: int = 20_000
    shard_examples: int = 2_000
    batch_examples: int = 16
    rounds: int = 2
    updates_per_round: int = 400
    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 0.05
    l2: float = 0.01


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier. ``weights`` holds one weight per hashed n-gram, followed by the intercept."""

    weights: np.ndarray
    settings: QualitySettings

    def with_score(self, docs: DataFrame, name: str = "score") -> DataFrame:
        """Add a column with the probability that each document's full text is of good quality.

        Rows are scored independently, so duplicates and null ids need no special handling. Null and empty texts
        are scored on the intercept alone. Other columns are preserved; an existing ``name`` column is replaced.
        """
        weights = docs.sparkSession.sparkContext.broadcast(self.weights)
        return docs.withColumn(
            name,
            make_block_udf(partial(_score_texts, weights, self.settings), "double")(
                sanitize_text()
            ),
        )

    def accepted(
        self, docs: DataFrame, min_score: float = QUALITY_THRESHOLD
    ) -> DataFrame:
        """Return the rows that score at least ``min_score``, with their columns unchanged."""
        score_col = unique_column_name(docs)
        return (
            self.with_score(docs, score_col)
            .filter(col(score_col) >= min_score)
            .drop(score_col)
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    settings: QualitySettings = QualitySettings(),
) -> QualityModel:
    """Train on the examples from ``sample_labelled_docs``. With no examples, every text scores 0.5."""
    examples = materialize(
        sample_labelled_docs(docs, labels, label, settings.max_examples)
    )
    num_shards = math.ceil(examples.count() / settings.shard_examples)
    state = np.zeros((2, (1 << settings.bits) + 1), np.float32)
    for _ in range(settings.rounds if num_shards else 0):
        broadcast_state = docs.sparkSession.sparkContext.broadcast(state)
        sharded = examples.withColumn("shard", pmod(F.hash("doc_id"), lit(num_shards)))
        deltas = partition_by_group(sharded, "shard", num_shards).applyInArrow(
            lambda shard: _train_shard(shard, broadcast_state.value, settings),
            "feature int, z float, n float",
        )
        totals = (
            deltas.groupBy("feature")
            .agg(F.sum("z").alias("z"), F.sum("n").alias("n"))
            .toArrow()
        )
        broadcast_state.destroy()
        state[:, totals["feature"].to_numpy()] += (
            np.array([totals["z"].to_numpy(), totals["n"].to_numpy()]) / num_shards
        )
    return QualityModel(_ftrl_weights(*state, settings).astype(np.float32), settings)


class _SparseFeatures:
    """Sparse matrix with one L2-normalised row per text, plus a final intercept feature that is always 1."""

    def __init__(self, texts: pa.Array, settings: QualitySettings):
        block = TextBlock(texts)
        words = Words(block, block.mapped(_token_kind))
        token_hashes = words.hashes(block.codes)
        token_hashes[1:][
            (token_hashes[1:] == token_hashes[:-1])
            & (words.owners[1:] == words.owners[:-1])
        ] = _REPEATED_TOKEN_HASH
        rolling_hash = RollingHash(token_hashes)
        rows = []
        ngram_hashes = []
        for length in range(1, settings.max_ngram + 1):
            text_indices, starts = words.runs(length)
            rows.append(text_indices)
            ngram_hashes.append(rolling_hash.between(starts, starts + length))
        ngrams = SparseCounts(
            np.concatenate(rows),
            np.concatenate(ngram_hashes),
            block.size,
            settings.bits,
        )
        frequencies = (
            ngrams.counts / np.bincount(ngrams.rows, ngrams.counts)[ngrams.rows]
        )
        self.rows = np.append(ngrams.rows, np.arange(block.size)).astype(np.int32)
        self.features = np.append(
            ngrams.features, np.full(block.size, 1 << settings.bits)
        ).astype(np.int32)
        self.values = np.append(np.sqrt(frequencies), np.ones(block.size)).astype(
            np.float32
        )

    def probabilities(self, weights: np.ndarray) -> np.ndarray:
        """Return the sigmoid of each row's dot product, given one weight per stored value."""
        return 0.5 + 0.5 * np.tanh(np.bincount(self.rows, weights * self.values) / 2)


def _token_kind(character: str) -> int:
    return GAP if character.isspace() else word_kind(character) or SYMBOL


def _score_texts(
    weights: Broadcast, settings: QualitySettings, texts: pa.Array
) -> np.ndarray:
    vectors = _SparseFeatures(texts, settings)
    return vectors.probabilities(weights.value[vectors.features])


def _ftrl_weights(
    z: np.ndarray, n: np.ndarray, settings: QualitySettings
) -> np.ndarray:
    """Compute the weights that minimise the regularised loss, from sums of adjusted (``z``) and squared (``n``) gradients."""
    soft_thresholded = np.sign(z) * np.maximum(np.abs(z) - settings.l1, 0)
    return -soft_thresholded / (
        (settings.beta + np.sqrt(n)) / settings.alpha + settings.l2
    )


def _train_shard(
    examples: pa.Table, initial_state: np.ndarray, settings: QualitySettings
) -> pa.Table:
    """Run one round of updates, cycling through a shard in mini-batches, and return the state deltas."""
    examples = examples.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    examples = examples.take(np.random.default_rng(0).permutation(len(examples)))
    texts = examples["text"].combine_chunks()
    labels = examples["label"].to_numpy()
    sizes = np.maximum(
        pc.binary_length(texts).to_numpy(), BLOCK_BYTES // settings.batch_examples
    )
    batches = [
        (_SparseFeatures(texts[lo:hi], settings), labels[lo:hi])
        for lo, hi in split_by_budget(sizes, BLOCK_BYTES)
    ]
    z, n = initial_state.astype(np.float64)
    for vectors, batch_labels in batches * math.ceil(
        settings.updates_per_round / len(batches)
    ):
        active, inverse = np.unique(vectors.features, return_inverse=True)
        weights = _ftrl_weights(z[active], n[active], settings)
        errors = vectors.probabilities(weights[inverse]) - batch_labels
        gradient = np.bincount(inverse, errors[vectors.rows] * vectors.values)
        updated_n = n[active] + gradient**2
        z[active] += (
            gradient
            - (np.sqrt(updated_n) - np.sqrt(n[active])) / settings.alpha * weights
        )
        n[active] = updated_n
    deltas = (np.array([z, n]) - initial_state).astype(np.float32)
    changed = np.flatnonzero(deltas.any(axis=0))
    return pa.table(
        {
            "feature": changed.astype(np.int32),
            "z": deltas[0, changed],
            "n": deltas[1, changed],
        }
    )
