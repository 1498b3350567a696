"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. The first four preserve the input columns.
Null and empty texts, null ids and duplicate rows are handled as described in each operator's
docstring. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.cli import main
from shelfcast.llm import queries
from shelfcast.llm.decontamination import remove_contaminated_docs
from shelfcast.llm.near_duplicates import remove_near_duplicates
from shelfcast.llm.packing import assemble_sequences, with_sequences
from shelfcast.llm.personal_data import pseudonymise
from shelfcast.reporting import log_metrics
from shelfcast.sources.workspace import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled documents in ``sf_dir``."""
    return queries.train_quality_model(spark, sf_dir).accepted(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates."""
    return remove_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an exact or fuzzy match of an item in the ``benchmark`` table."""
    return remove_contaminated_docs(
        docs, queries.read_table(spark, sf_dir, "benchmark")
    )


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace personal data with surrogates and update ``n_chars`` where the text changed."""
    return pseudonymise(docs, queries.get_surrogate_key(spark))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ``ids`` and its position in a training sequence."""
    return with_sequences(queries.tokenize_for_training(docs), queries.SEQUENCE_LENGTH)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = queries.read_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
        log_metrics("corpus pipeline", **{name: docs.count()})
    return docs


def training_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline and return one row per sequence, with its token ids and document positions."""
    return assemble_sequences(run(spark, sf_dir))


if __name__ == "__main__":
    main(jobs={"pieces": run, "sequences": training_sequences}, about=__doc__)
