"""Queries that run each operator, with production settings, on a data directory's full ``documents`` table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    to_json,
)

from shelfcast.llm.decontamination import with_leaks
from shelfcast.llm.fingerprints import fingerprint
from shelfcast.llm.labelled import is_held_out
from shelfcast.llm.language import fit_language_model
from shelfcast.llm.licenses import with_license_notices
from shelfcast.llm.near_duplicates import find_near_duplicate_groups
from shelfcast.llm.packing import with_sequences
from shelfcast.llm.personal_data import with_surrogates
from shelfcast.llm.quality import QUALITY_THRESHOLD, QualityModel, fit_quality_model
from shelfcast.llm.repeats import remove_duplicate_substrings
from shelfcast.llm.tokens import tokenize_into_pieces, resolve_tokenizer_path
from shelfcast.llm.toxicity import fit_toxicity_model
from shelfcast.reporting import log_warning

SEQUENCE_LENGTH = 4096
VOCABULARY_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
SURROGATE_KEY_SETTING = "spark.shelfcast.surrogate.secret"
LICENSE_NAMES = ("mit license", "apache license", "general public license")


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on the labelled documents in ``data_dir``, excluding the held-out set."""
    return fit_quality_model(
        read_table(spark, data_dir), _read_training_labels(spark, data_dir)
    )


def get_surrogate_key(spark: SparkSession) -> str:
    """Return the session's surrogate key. If unset, fall back to a public key that is only suitable for testing."""
    key = spark.conf.get(SURROGATE_KEY_SETTING, None)
    if not key:
        log_warning("anyone can recompute the surrogates", unset=SURROGATE_KEY_SETTING)
    return key or "public trial key"


def tokenize_for_training(docs: DataFrame) -> DataFrame:
    """Tokenize the documents and split their token ids into pieces that fit a training sequence."""
    return tokenize_into_pieces(
        docs,
        resolve_tokenizer_path(VOCABULARY_FILE),
        SEQUENCE_LENGTH,
        END_OF_DOCUMENT_ID,
        by_word=True,
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each document's license notices. The ``base`` metrics count only exact matches of ``LICENSE_NAMES``."""
    scanned = with_license_notices(read_table(spark, data_dir).select("doc_id", "text"))
    exact_matches = F.filter(
        "notices",
        lambda notice: (notice["edits"] == 0) & notice["phrase"].isin(*LICENSE_NAMES),
    )

    def join_distinct_labels(labels_col: str) -> Column:
        return array_join(sort_array(array_distinct(labels_col)), ",")

    return scanned.withColumn("base", exact_matches).select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.word").alias("first_word"),
        array_max("base.word").alias("last_word"),
        join_distinct_labels("base.label").alias("base_labels"),
        join_distinct_labels("notices.label").alias("labels"),
        coalesce(array_max("notices.score"), lit(0.0)).alias("score"),
        to_json("notices").alias("spans"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics from removing 50-byte substrings that occur in an earlier document."""
    return remove_duplicate_substrings(read_table(spark, data_dir), length=50).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents contaminated with ``benchmark`` items, and report the number and locations of those items."""
    docs = with_leaks(
        read_table(spark, data_dir).select("doc_id", "text"),
        read_table(spark, data_dir, "benchmark"),
    )
    return docs.select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        size("leaks").cast("long").alias("n_items"),
        to_json("leaks").alias("leaks"),
    )


def personal_data_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymised text, with the number and kinds of replacements."""
    docs = with_surrogates(
        read_table(spark, data_dir).select("doc_id", "text"), get_surrogate_key(spark)
    )
    return docs.select(
        "doc_id",
        "text",
        size("replacements").cast("long").alias("n_replaced"),
        array_join(sort_array(array_distinct("replacements.kind")), ",").alias("kinds"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic. Held-out labels are excluded from training."""
    docs = read_table(spark, data_dir).select("doc_id", "text")
    return _classify_by_threshold(
        fit_toxicity_model(docs, _read_training_labels(spark, data_dir)).with_score(
            docs
        ),
        0.5,
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being of good quality. Held-out labels are excluded from training."""
    return _classify_by_threshold(
        train_quality_model(spark, data_dir).with_score(read_table(spark, data_dir)),
        QUALITY_THRESHOLD,
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using a similarity threshold of 0.75 on five-word shingles."""
    return find_near_duplicate_groups(read_table(spark, data_dir))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint each document, so later versions can be compared with it without the original text."""
    return read_table(spark, data_dir).select(
        "doc_id", fingerprint("text").alias("fingerprint")
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. Held-out documents are excluded from training."""
    docs = read_table(spark, data_dir)
    predictions = fit_language_model(docs.filter(~is_held_out())).with_language(docs)
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed training sequences, with a checksum of its token ids."""
    pieces = tokenize_for_training(read_table(spark, data_dir))
    return with_sequences(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~is_held_out())


def _classify_by_threshold(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )
