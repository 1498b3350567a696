"""Test the physical plan properties that determine job scalability."""

import re
from functools import partial

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sha2, when

from shelfcast.jobs import JOBS
from shelfcast.operators.joins import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    lookup_join,
)
from tests.support import assert_same_rows, submit_concurrently

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

# Maximum number of shuffles allowed in each job's final plan.
SHUFFLE_BUDGETS = {
    "enriched_sales": 0,
    "catalog_imputation": 0,
    "trim_iqr_outliers": 0,
    "scaled_features": 0,
    "api_request_validation": 1,
    "csv_header_check": 1,
    "daily_rollup": 1,
    "series_stats": 1,
    "last_price": 1,
    "calendar_features": 2,
    "lag_features": 2,
    "rolling_means": 2,
    "level_aggregates": 2,
    "rolling_backtest": 3,
}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def plans(spark, small_dir):
    def get_job_plan(name: str) -> str:
        return get_executed_plan(JOBS[name](spark, small_dir))

    return submit_concurrently(
        {name: partial(get_job_plan, name) for name in SHUFFLE_BUDGETS}
    )


@pytest.mark.parametrize("name", SHUFFLE_BUDGETS)
def test_jobs_avoid_python_udfs_and_stay_within_shuffle_budget(plans, name):
    plan = plans[name].result()
    assert not re.search("Python|InArrow|Cartesian|NestedLoop", plan)
    assert len(re.findall(r"- Exchange ", plan)) <= SHUFFLE_BUDGETS[name]


def test_scans_use_predicate_pushdown_and_column_pruning(spark, small_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_executed_plan(JOBS["moving_average_forecast"](spark, small_dir))
    scans = [line for line in plan.splitlines() if "_sales" in line]
    assert len(scans) == 2
    for scan in scans:
        assert "GreaterThanOrEqual(date,2024-09-01)" in scan
        assert "price_base" not in scan


def test_chained_lookup_joins_on_aggregates_split_skewed_partitions(spark, configure):
    configure(
        NO_BROADCAST_CONF
        | {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    skewed_df = spark.range(90_000, numPartitions=8).select(
        when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("key"),
        sha2(F.hex("id"), 256).alias("load"),
    )
    with_counts_df = lookup_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    joined_df = lookup_join(
        with_counts_df, skewed_df.groupBy("key").agg(F.sum("key").alias("sum")), ["key"]
    )
    result_df = (
        joined_df.groupBy("key")
        .agg(F.max("load"), F.max("count").alias("count"), F.max("sum"))
        .filter("count > 1")
    )
    assert [row["count"] for row in result_df.collect()] == [30_000]
    assert get_executed_plan(result_df).count("skew=true") == 2


def test_lookup_join_preserves_left_rows_and_never_matches_null_keys(spark):
    left_df = spark.createDataFrame(
        [("a", 1), ("a", 1), ("a ", 1), (None, 1), ("a", None)],
        "item string, store int",
    )
    lookup_rows = [("a", 1, 5.0), (None, 1, 6.0), ("a", None, 7.0)]
    lookup_df = spark.createDataFrame(
        lookup_rows, "item string, store bigint, value double"
    )
    expected = [
        ("a", 1, 5.0),
        ("a", 1, 5.0),
        ("a ", 1, None),
        (None, 1, None),
        ("a", None, None),
    ]
    assert_same_rows(lookup_join(left_df, lookup_df, ["item", "store"]), expected)


def test_only_tables_within_row_limit_are_broadcast(spark, configure):
    configure(NO_BROADCAST_CONF)
    df = spark.range(10)
    assert "Broadcast" in get_executed_plan(
        df.join(broadcast_if_small(df, MAX_BROADCAST_ROWS), "id")
    )
    assert "Broadcast" not in get_executed_plan(
        df.join(broadcast_if_small(df, MAX_BROADCAST_ROWS + 1), "id")
    )
