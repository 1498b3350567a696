"""Training for tree models: decision tree, random forest and gradient-boosted trees.

Datasets of up to a million rows are trained with MLlib. Larger ones are converted to ``BinnedRows`` and trained
on all rows with the same split thresholds, limits and squared-error loss, but with different random sampling.
"""

import math
from abc import ABC, abstractmethod
from collections.abc import (
    Callable,
    Collection,
    Generator,
    Iterable,
    Iterator,
    Sequence,
)
from contextlib import closing, contextmanager, suppress
from dataclasses import dataclass, replace
from functools import cache, lru_cache
from itertools import islice
from typing import ClassVar

import numpy as np
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressionModel,
    GBTRegressor,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from shelfcast.concurrency import get_job_concurrency, run_concurrently
from shelfcast.conventions import DAILY_KEYS
from shelfcast.models.binned_boosting import boost, boosted_regressor
from shelfcast.models.binned_forest import grow_trees, predict_in_place
from shelfcast.models.binned_rows import BinnedRows
from shelfcast.models.encoding import (
    LABEL_COLUMN,
    FEATURES_COLUMN,
    FeatureEncoding,
    FeatureSet,
)
from shelfcast.models.kernels.tree_growth import TreeParams, prune_tree, stops
from shelfcast.models.trees import ArrayTrees, Member, TreeModel
from shelfcast.sources.workspace import materialize

# Maximum tree depth supported by MLlib.
MAX_DEPTH = 30

# MLlib picks split thresholds from a sample of maxBins squared rows, and this is the largest value it allows.
# Features are quantized, so it keeps only one threshold per non-empty bin, and even rare bins get sampled.
_MAX_BINS = 46_340

_MAX_TREES_PER_GROUP = 10

# Up to this row count, MLlib's low job overhead outweighs its higher per-row cost.
_MOST_MLLIB_ROWS = 1_000_000

TrainingTable = DataFrame | BinnedRows

# Expected fraction of distinct rows in a bootstrap sample, and bytes per leaf including its internal node.
_DRAWN_SHARE, _LEAF_BYTES = 1 - 1 / math.e, 500

# MLlib keeps statistics for every active node in every partition, so small partitions cost more than they save.
_PARTITION_ROWS = 500_000
_LEAST_PARTITION_ROWS = 50_000


def num_training_partitions(rows: int, spread: int = 1) -> int:
    """Return the partition count for a row count: at least ``spread``, provided there are enough rows.

    Partitioning affects the fitted model, so the count must not depend on cluster size.
    """
    return max(
        math.ceil(rows / _PARTITION_ROWS),
        min(spread, math.ceil(rows / _LEAST_PARTITION_ROWS)),
    )


@contextmanager
def training_table(
    rows: DataFrame, encoding: FeatureEncoding, keys: Sequence[str], spread: int = 1
) -> Iterator[TrainingTable]:
    """Yield labels and feature vectors cached for iterative training, or ``BinnedRows`` for large inputs."""
    num_rows = _count_rows(rows)
    if num_rows > _MOST_MLLIB_ROWS:
        yield replace(BinnedRows.build(rows, encoding, keys), spread=spread)
        return
    with _cached_vectors(
        rows, encoding, keys, num_training_partitions(num_rows, spread)
    ) as table:
        yield table


def _count_rows(rows: DataFrame) -> int:
    num_rows = rows.count()
    if not num_rows:
        raise ValueError("There are no rows to train on.")
    return num_rows


@contextmanager
def _cached_vectors(
    rows: DataFrame, encoding: FeatureEncoding, keys: Sequence[str], partitions: int
) -> Iterator[DataFrame]:
    """Yield the cached DataFrame of labels and feature vectors that MLlib trains on.

    MLlib's bootstrap sampling depends on row position. Partitioning and sorting by the unique keys
    makes the sample deterministic across runs, clusters and recomputation of lost partitions.
    """
    vectors_df = encoding.transform(rows).repartition(partitions, *keys)
    table = (
        vectors_df.sortWithinPartitions(*keys)
        .select(LABEL_COLUMN, FEATURES_COLUMN)
        .persist()
    )
    try:
        table.count()
        yield table
    finally:
        table.unpersist()


class Learner(ABC):
    """Base class holding the hyperparameters of a tree model."""

    fineness: ClassVar[int] = 1
    spread: ClassVar[int] = 1

    def fit(
        self,
        train_df: DataFrame,
        features: FeatureSet,
        keys: Sequence[str] = DAILY_KEYS,
    ) -> TreeModel:
        """Fit the feature encoding and the trees. ``keys`` must uniquely identify each row."""
        return TrainingSet.prepare(train_df, features, keys, self.fineness).fit(self)

    @abstractmethod
    def grow(self, table: TrainingTable) -> list[Member]:
        """Train the trees on a ``training_table``."""


@dataclass(frozen=True)
class TrainingSet:
    """Training rows with their encoding and, for large inputs, their binned form. Reusable across fits."""

    rows: DataFrame
    keys: Sequence[str]
    size: int
    encoding: FeatureEncoding
    binned: BinnedRows | None

    @classmethod
    def prepare(
        cls,
        rows: DataFrame,
        features: FeatureSet,
        keys: Sequence[str] = DAILY_KEYS,
        fineness: int = 1,
    ) -> "TrainingSet":
        """Fit the feature encoding and bin large inputs. ``keys`` must uniquely identify each row."""
        encoding = FeatureEncoding.fit(rows, features, fineness)
        num_rows = _count_rows(rows)
        binned = (
            BinnedRows.build(rows, encoding, keys)
            if num_rows > _MOST_MLLIB_ROWS
            else None
        )
        return cls(rows, keys, num_rows, encoding, binned)

    def without(self, dropped: Collection[str]) -> "TrainingSet":
        """Return a copy without the given features. The remaining features keep their means and bins."""
        features = self.encoding.features
        binned = self.binned and self.binned.without(
            [features.names.index(name) for name in dropped]
        )
        return replace(
            self,
            encoding=replace(self.encoding, features=features.without(dropped)),
            binned=binned,
        )

    def fit(self, learner: Learner) -> TreeModel:
        """Train the learner on this training set."""
        if self.binned:
            return TreeModel(
                self.encoding, learner.grow(replace(self.binned, spread=learner.spread))
            )
        partitions = num_training_partitions(self.size, learner.spread)
        with _cached_vectors(self.rows, self.encoding, self.keys, partitions) as table:
            return TreeModel(self.encoding, learner.grow(table))


@dataclass(frozen=True)
class SingleTree(Learner):
    """A single regression tree. It has few nodes, so it can afford more candidate split thresholds."""

    fineness: ClassVar[int] = 32
    max_depth: int = 1

    def grow(self, table: TrainingTable) -> list[Member]:
        if isinstance(table, BinnedRows):
            return [
                Member(
                    table.regressor(
                        grow_trees(
                            table, 1, table.rules(self.max_depth), bootstrap=False
                        ),
                        [1.0],
                    )
                )
            ]
        estimator = DecisionTreeRegressor(
            labelCol=LABEL_COLUMN, maxDepth=self.max_depth, maxBins=_MAX_BINS, seed=0
        )
        return [Member(estimator.fit(table))]


@dataclass(frozen=True)
class Forest(Learner):
    """A random forest.

    MLlib serializes all of a forest's nodes to every task at every level, which ends up dominating the
    runtime. Trees are therefore trained concurrently in small groups, and the groups are averaged.
    MLlib has no minimum split size, so it is approximated by a minimum leaf size of half of ``min_split``.
    Binned training uses the same effective minimum split size, but only requires ``min_leaf`` rows per leaf.
    No hyperparameter scales with the row count, so memory use for very deep trees grows linearly with it.
    """

    trees: int = 100
    max_depth: int = 10
    min_split: int = 5
    min_leaf: int = 2
    features_per_split: str = "all"
    seed: int = 42

    @property
    def family(self) -> "Forest":
        """Grouping key shared by learners that train the same sequence of equal-sized tree groups."""
        group_sizes = self._groves()
        return (
            replace(self, trees=group_sizes[0])
            if group_sizes[0] == group_sizes[-1]
            else self
        )

    def shorten(self, members: Sequence[Member]) -> list[Member]:
        """Truncate a larger forest of the same ``family`` to this forest's tree count and reweight it."""
        return [
            Member(member.regressor, num_trees / self.trees)
            for member, num_trees in zip(members, self._groves())
        ]

    def grow(self, table: TrainingTable) -> list[Member]:
        if isinstance(table, BinnedRows):
            return self._members(
                table, grow_trees(table, self.trees, self._rules(table))
            )

        def fit_group(group: tuple[int, int]) -> Member:
            group_index, num_trees = group
            estimator = RandomForestRegressor(
                labelCol=LABEL_COLUMN,
                numTrees=num_trees,
                maxDepth=self.max_depth,
                maxBins=_MAX_BINS,
                minInstancesPerNode=self._least_leaf(),
                featureSubsetStrategy=self.features_per_split,
                cacheNodeIds=True,
                checkpointInterval=-1,
                seed=self.seed + (group_index << 32),
            )
            return Member(estimator.fit(table), num_trees / self.trees)

        concurrency = get_job_concurrency(
            table.sparkSession, num_training_partitions(table.count())
        )
        return run_concurrently(
            table.sparkSession, fit_group, enumerate(self._groves()), concurrency
        )

    def fit_predict(
        self, train_df: DataFrame, rows: DataFrame, features: FeatureSet
    ) -> DataFrame:
        """Train on ``train_df`` and add ``prediction`` to ``rows``. The forest need not fit in one machine's memory."""
        with suppress(MemoryError):
            self.check_memory(train_df)
            if train_df.count() <= _MOST_MLLIB_ROWS:
                return self.fit(train_df, features).predict(rows)
        encoding = FeatureEncoding.fit(train_df, features)
        table = BinnedRows.build(train_df, encoding, DAILY_KEYS)
        encoded_df, input_cols = encoding.with_inputs(rows)
        indexed_df = materialize(
            encoded_df.select(
                *rows.columns, *input_cols, monotonically_increasing_id().alias("_row")
            )
        )
        scoring_df = indexed_df.select(
            col("_row").alias("identity"), lit(0.0).alias(LABEL_COLUMN), *input_cols
        )
        scoring_table = BinnedRows.of_inputs(scoring_df, input_cols, table.thresholds)
        predictions_df = predict_in_place(
            table, scoring_table, self.trees, self._rules(table)
        ).withColumnRenamed("identity", "_row")
        return indexed_df.join(predictions_df, "_row").select(
            *rows.columns, "prediction"
        )

    def check_memory(self, train_df: DataFrame) -> None:
        """Raise ``MemoryError`` if the forest's estimated maximum size exceeds the driver JVM's heap."""
        max_leaves = min(
            2**self.max_depth, _DRAWN_SHARE * train_df.count() / self.min_leaf
        )
        required_bytes = self.trees * max_leaves * _LEAF_BYTES
        if required_bytes > train_df.sparkSession._jvm.Runtime.getRuntime().maxMemory():
            raise MemoryError(
                f"{self} may need {required_bytes / 2**30:.1f} GiB; raise spark.driver.memory or use fewer trees"
            )

    def _least_leaf(self) -> int:
        return max(self.min_leaf, self.min_split // 2)

    def _rules(self, table: BinnedRows) -> TreeParams:
        params = table.rules(
            self.max_depth, self.min_leaf, self.features_per_split, self.seed
        )
        return params._replace(min_split=2 * self._least_leaf())

    def _members(self, table: BinnedRows, trees: Iterable[np.ndarray]) -> list[Member]:
        tree_iter = iter(trees)
        groups = (list(islice(tree_iter, size)) for size in self._groves())
        return [
            Member(
                table.regressor(group, [1 / len(group)] * len(group)),
                len(group) / self.trees,
            )
            for group in groups
        ]

    def _groves(self) -> list[int]:
        group_size = min(
            _MAX_TREES_PER_GROUP, math.ceil(self.trees / _MAX_TREES_PER_GROUP)
        )
        return [
            min(group_size, self.trees - start)
            for start in range(0, self.trees, group_size)
        ]


def can_share_trees(learners: Sequence[Learner], table: TrainingTable) -> bool:
    """Return whether ``make_shared_grower`` can derive these learners' trees by pruning larger ones."""
    return isinstance(table, BinnedRows) and all(
        isinstance(learner, Forest) for learner in learners
    )


def make_shared_grower(
    learners: Sequence[Learner], table: TrainingTable
) -> Callable[[Learner], list[Member]]:
    """Return a function equivalent to ``grow`` that reuses training work across the given learners.

    On binned rows, maximum depth and minimum split size only determine where a tree stops splitting. The
    largest forest is therefore trained once, and smaller ones are derived by truncating and pruning it.
    """
    if not can_share_trees(learners, table):
        return lambda learner: learner.grow(table)

    @lru_cache(maxsize=1)
    def get_trees(forest: Forest) -> list[np.ndarray]:
        return grow_trees(table, forest.trees, forest._rules(table))

    @cache
    def get_unpruned_members(largest: Forest, num_trees: int) -> list[Member]:
        return replace(largest, trees=num_trees)._members(table, get_trees(largest))

    def derive_members(forest: Forest) -> list[Member]:
        limits = {
            name: getattr(forest, name) for name in ("trees", "max_depth", "min_split")
        }
        compatible = [other for other in learners if replace(other, **limits) == forest]
        tree_counts, depths, min_splits = (
            [getattr(other, name) for other in compatible] for name in limits
        )
        largest = replace(
            forest,
            trees=max(tree_counts),
            max_depth=max(depths),
            min_split=min(min_splits),
        )
        unpruned_members = get_unpruned_members(largest, forest.trees)
        params = forest._rules(table)
        if params == largest._rules(table):
            return unpruned_members
        members = forest._members(
            table, (prune_tree(tree, params) for tree in get_trees(largest))
        )
        node_maps = (stops(tree, params) for tree in get_trees(largest))
        return [
            Member(
                replace(
                    pruned,
                    cut_from=unpruned,
                    stops=list(islice(node_maps, len(pruned.trees))),
                ),
                weight,
            )
            for (pruned, weight), (unpruned, _) in zip(members, unpruned_members)
        ]

    return derive_members


@dataclass(frozen=True)
class Boosting(Learner):
    """Gradient-boosted trees with squared-error loss.

    MLlib grows trees level-wise, so ``max_leaves`` is converted to the depth whose full tree has the
    closest leaf count. Trees are trained sequentially, so the only parallelism is across rows.
    """

    spread: ClassVar[int] = 8
    rounds: int = 50
    max_depth: int = MAX_DEPTH
    max_leaves: int = 20
    rate: float = 0.1
    feature_share: float = 0.8
    seed: int = 42

    @property
    def depth(self) -> int:
        """Effective maximum tree depth."""
        return min(self.max_depth, round(math.log2(self.max_leaves)))

    @property
    def family(self) -> tuple:
        """Grouping key shared by learners that train the same sequence of trees."""
        return (self.depth, self.rate, self.feature_share, self.seed)

    def grow(self, table: TrainingTable) -> list[Member]:
        if isinstance(table, BinnedRows):
            with closing(self.rounds_on(table)) as rounds:
                trees = [tree for tree, _ in islice(rounds, self.rounds)]
            return [Member(boosted_regressor(table, trees, self.rate))]
        # MLlib fits each tree to the gradient, which is twice the residual, so halve the learning rate.
        estimator = GBTRegressor(
            labelCol=LABEL_COLUMN,
            maxIter=self.rounds,
            maxDepth=self.depth,
            maxBins=_MAX_BINS,
            stepSize=self.rate / 2,
            featureSubsetStrategy=str(float(self.feature_share)),
            seed=self.seed,
        )
        return [Member(estimator.fit(table))]

    def rounds_on(
        self, table: BinnedRows, validation_table: BinnedRows | None = None
    ) -> Generator[tuple]:
        """Return an unbounded generator of each boosting round's tree and validation RMSE."""
        return boost(
            table,
            table.rules(self.depth, 1, str(float(self.feature_share)), self.seed),
            self.rate,
            validation_table,
        )

    def shorten(self, members: Sequence[Member]) -> list[Member]:
        """Truncate a model of the same ``family`` to ``rounds`` trees. MLlib models can only be rebuilt via the JVM."""
        [(full_model, _)] = members
        if isinstance(full_model, ArrayTrees):
            return [Member(replace(full_model, trees=full_model.trees[: self.rounds]))]
        java_model = full_model._java_obj
        java_class = (
            SparkSession.active()._jvm.org.apache.spark.ml.regression.GBTRegressionModel
        )
        truncated = java_class(
            f"{full_model.uid}_{self.rounds}",
            java_model.trees()[: self.rounds],
            java_model.treeWeights()[: self.rounds],
        )
        return [Member(GBTRegressionModel(truncated))]


@dataclass(frozen=True)
class EarlyStoppingResult:
    """A boosted model truncated at its best round, with the validation RMSE of every round that ran."""

    model: TreeModel
    best_round: int
    errors: list[float]


def fit_with_early_stopping(
    learner: Boosting,
    train_df: DataFrame,
    validation_df: DataFrame,
    features: FeatureSet,
    keys: Sequence[str],
    patience: int,
) -> EarlyStoppingResult:
    """Boost until validation RMSE has not improved for ``patience`` rounds, up to ``learner.rounds`` rounds.

    MLlib supports neither patience nor warm starts, so it first trains ``5 * patience`` rounds, then
    retrains the same sequence of trees with twice as many rounds until the stopping criterion is met.
    On binned rows, each tree is trained once and training ends as soon as the criterion is met.
    """
    encoding = FeatureEncoding.fit(train_df, features)
    members, errors = [], []

    def should_continue() -> bool:
        return len(errors) < min(
            learner.rounds, best_round(errors, patience) + patience
        )

    with training_table(train_df, encoding, keys, learner.spread) as table:
        validation_size = _count_rows(validation_df)
        if isinstance(table, BinnedRows):
            validation_table, trees = (
                BinnedRows.build(validation_df, encoding, keys, table.thresholds),
                [],
            )
            with closing(learner.rounds_on(table, validation_table)) as rounds:
                while should_continue():
                    tree, error = next(rounds)
                    trees.append(tree)
                    errors.append(error)
            members = [
                Member(
                    boosted_regressor(
                        table, trees[: best_round(errors, patience)], learner.rate
                    )
                )
            ]
        else:
            with _cached_vectors(
                validation_df,
                encoding,
                keys,
                num_training_partitions(validation_size, learner.spread),
            ) as validation_table:
                while should_continue():
                    members = replace(
                        learner,
                        rounds=min(2 * len(errors) or 5 * patience, learner.rounds),
                    ).grow(table)
                    errors = list(
                        map(
                            math.sqrt,
                            members[0].regressor.evaluateEachIteration(
                                validation_table, "squared"
                            ),
                        )
                    )
    best = best_round(errors, patience)
    return EarlyStoppingResult(
        TreeModel(encoding, replace(learner, rounds=best).shorten(members)),
        best,
        errors,
    )


def best_round(errors: Sequence[float], patience: int) -> int:
    """Return the 1-based round with the lowest error, stopping after ``patience`` rounds without improvement."""
    best = 0
    for round_number, error in enumerate(errors, 1):
        if round_number - best > patience:
            break
        if not best or error < errors[best - 1]:
            best = round_number
    return best
