"""Fitted tree models, each made up of a feature encoding and a weighted sum of regressors."""

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml import Model
from pyspark.ml.regression import (
    DecisionTreeRegressionModel,
    GBTRegressionModel,
    RandomForestRegressionModel,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, struct
from pyspark.sql.types import DoubleType, StructField, StructType

from shelfcast.concurrency import run_concurrently
from shelfcast.models.encoding import FEATURES_COLUMN, FeatureEncoding
from shelfcast.models.kernels.routing import LeafRouter
from shelfcast.models.kernels.tree_growth import fast_take
from shelfcast.sources.files import read_text, write_text

_TREE_FIELDS = ("columns", "thresholds", "lefts", "depth", "values")

_BATCHES_PER_BLOCK = 3


@dataclass(frozen=True, eq=False)
class ArrayTrees:
    """An additive ensemble of trees, each a tuple of ``_TREE_FIELDS``, with gain-based feature importances in ``shares``.

    For pruned trees, ``cut_from`` is the unpruned ensemble and ``stops`` maps its nodes to the pruned trees' nodes.
    """

    trees: Sequence[tuple]
    shares: np.ndarray
    cut_from: "ArrayTrees | None" = None
    stops: Sequence[np.ndarray] = ()

    def save(self, path: str) -> None:
        """Write the trees to a new directory, one row per tree."""
        spark = SparkSession.active()
        columns = dict(zip(_TREE_FIELDS, map(list, zip(*self.trees))))
        spark.createDataFrame(
            pa.table({"tree": range(len(self.trees))} | columns)
        ).write.parquet(f"{path}/nodes")
        write_text(spark, f"{path}/shares.json", json.dumps(self.shares.tolist()))

    @classmethod
    def load(cls, path: str) -> "ArrayTrees":
        """Load trees written by ``save``."""
        spark = SparkSession.active()
        table = spark.read.parquet(f"{path}/nodes").toArrow().sort_by("tree")
        columns = (
            (
                table[name].to_pylist()
                if name == "depth"
                else [cell.values.to_numpy() for cell in table[name]]
            )
            for name in _TREE_FIELDS
        )
        return cls(
            list(zip(*columns)),
            np.array(json.loads(read_text(spark, f"{path}/shares.json"))),
        )

    @cached_property
    def _shared(self) -> Broadcast:
        return SparkSession.active().sparkContext.broadcast(self.trees)

    @cached_property
    def _shared_stops(self) -> Broadcast | None:
        return (
            SparkSession.active().sparkContext.broadcast(self.stops)
            if self.stops
            else None
        )


_REGRESSOR_CLASSES = {
    regressor_class.__name__: regressor_class
    for regressor_class in (
        ArrayTrees,
        DecisionTreeRegressionModel,
        GBTRegressionModel,
        RandomForestRegressionModel,
    )
}


class Member(NamedTuple):
    """A regressor and its weight in an ensemble."""

    regressor: Model | ArrayTrees
    weight: float = 1.0

    def shares(self) -> np.ndarray:
        """Return the regressor's feature importances, as fractions of its reduction in squared error."""
        regressor = self.regressor
        return (
            regressor.shares
            if isinstance(regressor, ArrayTrees)
            else regressor.featureImportances.toArray()
        )


def with_predictions(
    df: DataFrame, encoding: FeatureEncoding, ensembles: Mapping[str, Sequence[Member]]
) -> DataFrame:
    """Add a prediction column per ensemble. All must be trained on the same table; shared regressors run once."""
    regressors = list(
        dict.fromkeys(
            member.regressor for members in ensembles.values() for member in members
        )
    )
    if isinstance(regressors[0], ArrayTrees):
        encoded_df, input_cols = encoding.with_inputs(df)
        scored_df = encoded_df.selectExpr(*df.columns, *input_cols).withColumn(
            "_sums", _sums(input_cols, regressors, ensembles)
        )
        return scored_df.withColumns(
            {name: col("_sums")[name] for name in ensembles}
        ).drop("_sums", *input_cols)
    vectors_df = encoding.transform(df)
    member_cols = {
        regressor: f"_member_{index}" for index, regressor in enumerate(regressors)
    }
    for regressor, member_col in member_cols.items():
        vectors_df = regressor.transform(
            vectors_df, {regressor.predictionCol: member_col}
        )
    predictions = {
        name: sum(col(member_cols[regressor]) * weight for regressor, weight in members)
        for name, members in ensembles.items()
    }
    return vectors_df.withColumns(predictions).drop(
        FEATURES_COLUMN, *member_cols.values()
    )


def _sums(
    input_cols: Sequence[str],
    regressors: list[ArrayTrees],
    ensembles: Mapping[str, Sequence[Member]],
) -> Column:
    """Return a struct column with each ensemble's prediction.

    All trees run in one Arrow UDF and share split comparisons. Trees pruned from the same tree share its traversal.
    """
    variants_by_base = {}
    for regressor_index, regressor in enumerate(regressors):
        variants_by_base.setdefault(regressor.cut_from or regressor, []).append(
            (regressor_index, regressor._shared_stops)
        )
    broadcasts = [
        (base._shared, variants) for base, variants in variants_by_base.items()
    ]
    num_regressors = len(regressors)
    ensemble_weights = {
        name: [(regressors.index(regressor), weight) for regressor, weight in members]
        for name, members in ensembles.items()
    }

    def predict_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        trees = [
            (variants, *indexed_tree)
            for base, variants in broadcasts
            for indexed_tree in enumerate(base.value)
        ]
        router = LeafRouter(tree[:-1] for _, _, tree in trees)
        for block in map(pa.concat_arrays, batched(batches, _BATCHES_PER_BLOCK)):
            features = np.array([column.to_numpy() for column in block.flatten()])
            split_results, sums = router.answers(features), np.zeros(
                (num_regressors, len(block))
            )
            for router_index, (variants, tree_index, tree) in enumerate(trees):
                leaves = router.leaves(router_index, features, split_results)
                for regressor_index, node_maps in variants:
                    sums[regressor_index] += fast_take(
                        tree[-1],
                        (
                            fast_take(node_maps.value[tree_index], leaves)
                            if node_maps
                            else leaves
                        ),
                    )
            predictions = [
                sum(sums[index] * weight for index, weight in members)
                for members in ensemble_weights.values()
            ]
            yield pa.StructArray.from_arrays(predictions, list(ensemble_weights))

    return arrow_udf(
        predict_batches,
        StructType([StructField(name, DoubleType()) for name in ensemble_weights]),
    )(struct(*input_cols))


@dataclass(frozen=True)
class TreeModel:
    """A fitted model that predicts quantity for any row with its feature columns, regardless of their values."""

    encoding: FeatureEncoding
    members: Sequence[Member]

    def predict(self, df: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Add the raw prediction, without rounding or clipping. Supports streaming DataFrames."""
        return with_predictions(df, self.encoding, {output_col: self.members})

    def importances(self) -> dict[str, float]:
        """Return each feature's fraction of the squared-error reduction, averaged over trees, in descending order."""
        scores = sum(member.weight * member.shares() for member in self.members)
        importances = zip(
            self.encoding.features.names, (scores / (scores.sum() or 1)).tolist()
        )
        return dict(sorted(importances, key=lambda item: (-item[1], item[0])))

    def save(self, path: str) -> None:
        """Write the encoding and trees to a new directory."""
        spark = self.encoding.means.sparkSession
        artifacts = {"encoding": self.encoding}
        artifacts |= {
            f"trees/{index}": member.regressor
            for index, member in enumerate(self.members)
        }
        manifest = [
            {"kind": type(member.regressor).__name__, "weight": member.weight}
            for member in self.members
        ]
        run_concurrently(
            spark, lambda name: artifacts[name].save(f"{path}/{name}"), artifacts
        )
        write_text(spark, f"{path}/members.json", json.dumps(manifest))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TreeModel":
        """Load a model written by ``save``."""
        manifest = json.loads(read_text(spark, f"{path}/members.json"))

        def load_member(index: int) -> Member:
            entry = manifest[index]
            return Member(
                _REGRESSOR_CLASSES[entry["kind"]].load(f"{path}/trees/{index}"),
                entry["weight"],
            )

        members = run_concurrently(spark, load_member, range(len(manifest)))
        return cls(FeatureEncoding.load(spark, f"{path}/encoding"), members)
