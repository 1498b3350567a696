"""Sampling and holdout splitting of labelled documents for classifier training."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    crc32,
    isnotnull,
    lit,
    struct,
    xxhash64,
)

from shelfcast.llm.arrays import RollingHash
from shelfcast.llm.texts import (
    TextBlock,
    Words,
    make_block_udf,
    sanitize_text,
    word_kind,
)
from shelfcast.operators.joins import broadcast_if_small

_SHINGLE_WORDS = 20


def is_held_out(folds: int = 5) -> Column:
    """Return whether a row's ``doc_id`` is in the holdout fold. Null ids are also held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % folds == 0, lit(True))


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` documents by id hash, returning ``doc_id``, ``label`` and the full ``text``.

    Null ids and labels other than 0 and 1 are ignored. An id with multiple labels gets the majority
    label, or 1 on a tie. Exact duplicates and most near-duplicates are removed within each label, keeping
    the lowest id, so that a classifier does not overfit to the words of a heavily duplicated page. The
    sample is drawn from the labels alone, so the corpus is scanned once and not shuffled.
    """
    valid_labels = labels.select(
        col("doc_id").cast("long"), col(label_col).cast("int").alias("label")
    )
    valid_labels = valid_labels.filter(isnotnull("doc_id") & col("label").isin(0, 1))
    sampled_labels = (
        valid_labels.groupBy("doc_id")
        .agg((avg("label") >= 0.5).cast("int").alias("label"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    texts = docs.select(col("doc_id").cast("long"), "text").join(
        broadcast_if_small(sampled_labels, max_rows), "doc_id"
    )
    examples = texts.withColumn("text", sanitize_text()).withColumn(
        "copy", make_block_udf(_min_shingle_hashes, "long")("text")
    )
    deduplicated = examples.groupBy("label", "copy").agg(
        F.min(struct("doc_id", "label", "text")).alias("first")
    )
    return deduplicated.select("first.*")


def _min_shingle_hashes(texts: pa.Array) -> np.ndarray:
    """Return each text's minimum hash over the full text and its shingles of ``_SHINGLE_WORDS`` words."""
    block = TextBlock(texts)
    words = Words(block, block.mapped(word_kind))
    rolling_hash = RollingHash(block.codes)
    text_idx, first_word_idx = words.runs(_SHINGLE_WORDS)
    min_hashes = rolling_hash.between(block.bounds[:-1], block.bounds[1:])
    np.minimum.at(
        min_hashes,
        text_idx,
        rolling_hash.between(
            words.starts[first_word_idx],
            words.ends[first_word_idx + _SHINGLE_WORDS - 1],
        ),
    )
    return min_hashes.view(np.int64)
