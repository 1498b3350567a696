"""Toxicity classifier using gradient-boosted trees on dense features, calibrated with isotonic regression.

A fixed word list misses most corpus-specific abuse, so the lexicon is also learned: words and stems
are assigned to tiers by how reliably they indicate a toxic document. Training features use
leave-one-out counts to avoid target leakage, which would make the trees rely too much on the lexicon.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    greatest,
    least,
    lit,
    pmod,
    sqrt,
    struct,
    xxhash64,
)

from shelfcast.llm.labelled import sample_labelled_docs
from shelfcast.llm.texts import make_block_udf, sanitize_text
from shelfcast.llm.toxicity_features import NUM_TIERS, FeatureExtractor, tally_terms
from shelfcast.llm.workers import (
    get_or_build_cached,
    broadcast_value,
    unique_column_name,
)
from shelfcast.reporting import collect_metrics
from shelfcast.sources.workspace import materialize

Lexicon = tuple[np.ndarray, np.ndarray]

_EXAMPLES_PER_SHARD = 25_000


@dataclass(frozen=True)
class ToxicitySettings:
    """Training settings for the toxicity classifier.

    Training uses up to ``max_examples`` labelled documents and keeps the ``max_terms`` highest-confidence terms.
    One in ``calibration_folds`` examples is held out for calibration. If the holdout has fewer than
    ``min_calibration`` examples of either class, all examples are used for both training and calibration.
    """

    max_examples: int = 50_000
    max_terms: int = 200_000
    trees: int = 20
    depth: int = 3
    step: float = 0.3
    calibration_folds: int = 4
    min_calibration: int = 10
    seed: int = 42


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted lexicon and calibrated tree pipeline. Only ``base_rate`` is set if a class had no examples."""

    base_rate: float
    lexicon: Lexicon | None = None
    stages: PipelineModel | None = None

    def with_score(self, docs: DataFrame, output_col: str = "score") -> DataFrame:
        """Add a column with the calibrated probability that each full text is toxic.

        Rows are scored independently, so duplicate rows and null ids get no special handling. Null and
        empty texts have all-zero features. An existing ``output_col`` is replaced; other columns are preserved.
        """
        if self.stages is None:
            return docs.withColumn(output_col, lit(self.base_rate))
        features = array_to_vector(_extract_features(docs.sparkSession, self.lexicon))
        scored_df = self.stages.transform(
            docs.select(struct("*").alias("row"), features.alias("features"))
        )
        temp_col = unique_column_name(docs)
        return (
            scored_df.select("row.*", col("score").alias(temp_col))
            .withColumn(output_col, col(temp_col))
            .drop(temp_col)
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    settings: ToxicitySettings = ToxicitySettings(),
) -> ToxicityModel:
    """Fit a toxicity model on the documents selected by ``sample_labelled_docs``.

    If all examples share one label, the model always predicts that label. With no examples, it predicts 0.
    """
    spark = docs.sparkSession
    examples_df = materialize(
        sample_labelled_docs(docs, labels, label_col, settings.max_examples)
    )
    is_toxic = col("label") == 1
    is_holdout = pmod(F.hash("doc_id"), lit(settings.calibration_folds)) == 0
    counts = collect_metrics(
        examples_df,
        rows=count("*"),
        toxic=count_if(is_toxic),
        calibration=least(
            count_if(is_holdout & is_toxic), count_if(is_holdout & ~is_toxic)
        ),
    )
    base_rate = counts["toxic"] / max(counts["rows"], 1)
    if base_rate in (0, 1):
        return ToxicityModel(base_rate)

    lexicon, toxic_loo_lexicon, clean_loo_lexicon = _learn_lexicons(
        examples_df, base_rate, settings.max_terms
    )
    features_df = materialize(
        examples_df.filter(is_toxic)
        .withColumn("features", _extract_features(spark, toxic_loo_lexicon))
        .union(
            examples_df.filter(~is_toxic).withColumn(
                "features", _extract_features(spark, clean_loo_lexicon)
            )
        )
        .drop("text")
    )
    # MLlib samples split candidates per partition, so partition and sort by doc_id alone for reproducibility.
    num_shards = counts["rows"] // _EXAMPLES_PER_SHARD + 1
    features_df = features_df.repartitionById(
        num_shards, pmod(xxhash64("doc_id"), lit(num_shards)).cast("int")
    )
    features_df = features_df.sortWithinPartitions("doc_id").withColumn(
        "features", array_to_vector("features")
    )
    use_holdout = counts["calibration"] >= settings.min_calibration
    gbt_model = GBTClassifier(
        maxIter=settings.trees,
        maxDepth=settings.depth,
        stepSize=settings.step,
        minInstancesPerNode=3,
        maxBins=64,
        seed=settings.seed,
    ).fit(features_df.filter(~is_holdout) if use_holdout else features_df)
    calibrator = IsotonicRegression(
        featuresCol="probability", featureIndex=1, predictionCol="score"
    ).fit(
        gbt_model.transform(
            features_df.filter(is_holdout) if use_holdout else features_df
        )
    )
    return ToxicityModel(base_rate, lexicon, PipelineModel([gbt_model, calibrator]))


def _extract_features(spark: SparkSession, lexicon: Lexicon) -> Column:
    lexicon_broadcast = broadcast_value(spark, lexicon)
    features_udf = make_block_udf(
        lambda texts: get_or_build_cached(lexicon_broadcast, FeatureExtractor).read(
            texts
        ),
        "array<double>",
    )
    return features_udf(sanitize_text())


def _learn_lexicons(
    examples_df: DataFrame, base_rate: float, max_terms: int
) -> list[Lexicon]:
    """Return the full lexicon, followed by its leave-one-out variants for toxic and for clean examples."""
    partial_counts_df = examples_df.select("text", "label").mapInArrow(
        tally_terms, "term long, documents long, toxic long"
    )
    counts_df = partial_counts_df.groupBy("term").agg(
        F.sum("documents").alias("documents"), F.sum("toxic").alias("toxic")
    )
    doc_count = col("documents")
    toxic_count = col("toxic")
    variants = {
        "all": (toxic_count, doc_count),
        "toxic": (toxic_count - 1, doc_count - 1),
        "clean": (toxic_count, doc_count - 1),
    }
    confidence_df = counts_df.filter(toxic_count > 1).select(
        "term",
        *(
            _wilson_confidence(*counts, base_rate).alias(name)
            for name, counts in variants.items()
        ),
    )
    top_terms = (
        confidence_df.filter(col("clean") * (NUM_TIERS + 1) >= 1)
        .orderBy(desc("all"), "term")
        .limit(max_terms)
        .toArrow()
    )
    term_hashes = top_terms["term"].to_numpy().view(np.uint64)
    order = np.argsort(term_hashes)
    return [
        (
            term_hashes[order],
            np.clip(
                top_terms[name].to_numpy()[order] * (NUM_TIERS + 1), 0, NUM_TIERS
            ).astype(np.int8),
        )
        for name in variants
    ]


def _wilson_confidence(
    toxic_count: Column, doc_count: Column, base_rate: float
) -> Column:
    """Return the Wilson lower bound (z = 2) of a term's toxic rate, rescaled from [base_rate, 1] to [0, 1]."""
    margin = 2 * sqrt(
        toxic_count * greatest(doc_count - toxic_count, lit(0)) / doc_count + 1
    )
    lower_bound = (toxic_count + 2 - margin) / (greatest(doc_count, toxic_count) + 4)
    return (lower_bound - base_rate) / (1 - base_rate)
