"""Test median aggregation over many small groups, using synthetic sales."""

import pytest
from pyspark.sql.functions import median

from shelfcast.conventions import DAILY_KEYS
from shelfcast.operators.quantiles import aggregate_with_median
from shelfcast.operators.rollups import daily_rollup


@pytest.fixture(scope="module")
def sales(spark):
    """Return skewed sales: two high-volume items (low and high price cardinality) and many low-volume items."""
    return spark.range(3_000, numPartitions=3).selectExpr(
        "DATE'2024-01-01' AS date",
        "1L AS store_id",
        "CAST(IF(id < 2000, id % 2, 2 + pmod(xxhash64(id), 500)) AS string) AS item_id",
        "IF(id % 7 = 0, NULL, pmod(xxhash64(id, 1), IF(id % 2 = 0, 3, 9973)) / 7D) AS price_base",
        "1D AS quantity",
    )


def collect_medians(df) -> dict:
    return dict(df.select("item_id", "price_base").collect())


def test_daily_medians_match_builtin_median_without_percentile_aggregate(sales):
    expected = collect_medians(
        sales.groupBy("item_id").agg(median("price_base").alias("price_base"))
    )
    daily_df = daily_rollup(sales)
    assert "percentile" not in daily_df._jdf.queryExecution().optimizedPlan().toString()
    assert collect_medians(daily_df) == expected and None in expected.values()
    medians_df = aggregate_with_median(
        sales,
        DAILY_KEYS,
        "price_base",
        "price_base",
        max_group_values=900,
        mostly_tiny=True,
    )
    assert collect_medians(medians_df) == expected
