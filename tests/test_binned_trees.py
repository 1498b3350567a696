"""Tests for the binned trees used on large tables, compared with MLlib and each other on synthetic sales data."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql.functions import lit, xxhash64

from shelfcast.conventions import DAILY_KEYS
from shelfcast.models import learners
from shelfcast.models.encoding import LABEL_COLUMN, FeatureSet
from shelfcast.models.kernels.tree_walk import bootstrap_counts
from shelfcast.models.learners import Boosting, Forest, fit_with_early_stopping
from shelfcast.models.trees import ArrayTrees, Member, TreeModel
from shelfcast.sources.workspace import materialize

FEATURES = FeatureSet(("item_id",), ("price_base", "size"))


@pytest.fixture(scope="module")
def daily(spark):
    sales_df = spark.range(3_000, numPartitions=3).selectExpr(
        "DATE'2024-01-01' AS date",
        "id AS store_id",
        "IF(id % 97 = 0, NULL, CAST(id % 20 AS string)) AS item_id",
        "IF(id % 11 = 0, NULL, CAST(id % 13 AS double)) AS price_base",
        "CAST(id % 7 AS double) AS size",
        "id % 20 * (1 + id % 7) - id % 13 + pmod(xxhash64(id), 100000) / 1e4 AS quantity",
    )
    return materialize(sales_df)


@pytest.fixture
def enlarge(monkeypatch):
    """Return a callable that sets the MLlib row limit to zero, so every table is then treated as large."""
    return lambda: monkeypatch.setattr("shelfcast.models.learners._MOST_MLLIB_ROWS", 0)


def collect_sorted_predictions(predictions_df) -> np.ndarray:
    return (
        predictions_df.select("store_id", "prediction")
        .toArrow()
        .sort_by("store_id")["prediction"]
        .to_numpy()
    )


def test_saved_binned_forest_matches_mllib_on_same_bootstrap_sample(
    spark, daily, enlarge, tmp_path
):
    enlarge()
    model = Forest(trees=1, max_depth=3, min_leaf=150, seed=0).fit(daily, FEATURES)
    assert isinstance(model.members[0].regressor, ArrayTrees)
    table = daily.withColumn("identity", xxhash64(*DAILY_KEYS)).toArrow()
    bootstrap_sample = table.take(
        np.repeat(
            np.arange(len(table)), bootstrap_counts(table["identity"].to_numpy(), 0)
        )
    )
    mllib_tree = DecisionTreeRegressor(
        labelCol=LABEL_COLUMN, maxDepth=3, minInstancesPerNode=150, maxBins=1000
    )
    expected_model = replace(
        model,
        members=[
            Member(
                mllib_tree.fit(
                    model.encoding.transform(spark.createDataFrame(bootstrap_sample))
                )
            )
        ],
    )
    model.save(f"{tmp_path}/model")
    loaded_model = TreeModel.load(spark, f"{tmp_path}/model")
    np.testing.assert_allclose(
        collect_sorted_predictions(loaded_model.predict(daily)),
        collect_sorted_predictions(expected_model.predict(daily)),
    )
    assert loaded_model.importances() == pytest.approx(expected_model.importances())


def test_task_local_subtrees_match_histogram_based_subtrees(
    daily, enlarge, monkeypatch
):
    enlarge()
    forest = Forest(trees=2, max_depth=5, features_per_split="sqrt")
    expected = collect_sorted_predictions(forest.fit(daily, FEATURES).predict(daily))
    for name, value in {
        "_TOP_LEVELS": 1,
        "_SUBTREE_DRAWS": 900,
        "_GROUP_DRAWS": 700,
    }.items():
        monkeypatch.setattr(f"shelfcast.models.binned_forest.{name}", value)
    np.testing.assert_allclose(
        collect_sorted_predictions(
            forest.fit(daily.repartition(5), FEATURES).predict(daily)
        ),
        expected,
    )


def test_binned_early_stopping_trains_no_rounds_beyond_patience(daily, enlarge):
    train_df = daily.filter("store_id < 2000")
    validation_df = daily.filter("store_id >= 2000").withColumn(LABEL_COLUMN, lit(37.0))
    learner = Boosting(rounds=50, max_leaves=2, feature_share=1.0)
    expected = fit_with_early_stopping(
        learner, train_df, validation_df, FEATURES, DAILY_KEYS, 2
    )
    enlarge()
    actual = fit_with_early_stopping(
        learner, train_df, validation_df, FEATURES, DAILY_KEYS, 2
    )
    assert actual.best_round == expected.best_round
    assert actual.errors == pytest.approx(expected.errors[: expected.best_round + 2])


def test_ensemble_is_scored_in_single_call_and_supports_streaming(
    spark, daily, enlarge, tmp_path
):
    enlarge()
    model = Forest(trees=3, max_depth=2).fit(daily, FEATURES)
    plan = model.predict(daily)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("add_up(") == 1 and "UDF(" not in plan
    member_predictions = [
        collect_sorted_predictions(replace(model, members=[member]).predict(daily))
        for member in model.members
    ]
    daily.write.parquet(f"{tmp_path}/rows")
    stream_writer = model.predict(
        spark.readStream.schema(daily.schema).parquet(f"{tmp_path}/rows")
    ).writeStream
    stream_writer = stream_writer.trigger(availableNow=True).option(
        "checkpointLocation", f"{tmp_path}/progress"
    )
    stream_writer.start(f"{tmp_path}/scored", "parquet").awaitTermination()
    np.testing.assert_array_equal(
        collect_sorted_predictions(spark.read.parquet(f"{tmp_path}/scored")),
        sum(member_predictions),
    )
