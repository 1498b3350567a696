"""Test results that have no exact SQL reference, such as sketch error bounds and random split proportions."""

import math

import numpy as np
import pandas as pd
import pytest
from shelfcast.operators.rollups import aggregate_daily_quantities
from shelfcast.operators.splits import split_train_validation_test, with_folds
from shelfcast.plans import exploration, preparation, pricing
from shelfcast.sources.dataset import Dataset
from tests.support import as_tuples, assert_same_rows, run_reference_sql


@pytest.fixture(params=["medium_dir", "awkward_dir", "empty_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def read_history(data_dir: str) -> pd.DataFrame:
    return pd.read_parquet(
        [f"{data_dir}/offline_sales.parquet", f"{data_dir}/online_sales.parquet"]
    )


def test_approx_percentiles_are_within_rank_error_bound(spark, folder):
    history_pdf = read_history(folder)
    rows = exploration.approx_sales_quantiles(spark, folder).collect()
    assert len({(row.column_name, row.percentile) for row in rows}) == len(rows) == 15
    for column, percentile, count, estimate in rows:
        values = history_pdf[column].dropna()
        assert count == len(values) and (estimate is None) == values.empty
        if count:
            assert (values < estimate).sum() <= (percentile / 100 + 0.001) * count + 1
            assert (values <= estimate).sum() >= (percentile / 100 - 0.001) * count - 1


def test_approx_distinct_counts_are_within_tolerance(spark, folder):
    history_pdf = read_history(folder).dropna(subset="date")
    sales_by_period = {
        "all": history_pdf,
        **dict(list(history_pdf.groupby(history_pdf.date.astype(str).str[:7]))),
    }
    rows = exploration.approx_monthly_distincts(spark, folder).collect()
    assert sorted(row.period for row in rows) == sorted(sales_by_period)
    for period, row_count, item_count, series_count in rows:
        sales_pdf = sales_by_period[period]
        assert row_count == len(sales_pdf)
        assert item_count == pytest.approx(sales_pdf.item_id.nunique(), rel=0.05)
        assert series_count == pytest.approx(
            len(sales_pdf[["item_id", "store_id"]].dropna().drop_duplicates()), rel=0.05
        )


def test_approx_price_medians_are_within_rank_error_bound(spark, folder):
    catalog_pdf = pd.read_parquet(
        f"{folder}/product_catalog.parquet",
        columns=["item_id", "dept_name", "class_name"],
    )
    daily_pdf = (
        run_reference_sql("daily_rollup", folder)
        .to_pandas()
        .dropna(subset="price_base")
    )
    daily_pdf = daily_pdf.merge(
        catalog_pdf.replace({None: "Unknown"}), how="left"
    ).assign(unused="")
    levels = {
        "item": ["item_id", "unused"],
        "dept_class": ["dept_name", "class_name"],
        "dept": ["dept_name", "unused"],
    }
    prices_by_group = {
        (level, *key): prices
        for level, columns in (levels | {"overall": ["unused", "unused"]}).items()
        for key, prices in daily_pdf.groupby(columns).price_base
    }
    rows = pricing.approx_price_medians(spark, folder).collect()
    assert sorted(row[:3] for row in rows) == sorted(prices_by_group)
    for row in rows:
        prices = prices_by_group[row[:3]]
        assert row.price_days == len(prices)
        assert (
            max(
                (prices < row.median_price - 1e-9).mean(),
                (prices > row.median_price + 1e-9).mean(),
            )
            <= 0.51
        )


def test_value_ranges_match_pandas(spark, folder):
    rows = exploration.column_value_ranges(spark, folder).collect()
    assert {row[:2] for row in rows} == {
        row[:2] for row in as_tuples(run_reference_sql("table_profile", folder))
    }
    for table, column, distinct_count, min_value, max_value in rows:
        values = pd.read_parquet(f"{folder}/{table}.parquet")[column].dropna()
        cast = float if values.dtype.kind in "if" else str
        assert distinct_count == values.nunique()
        expected_bounds = values.agg(["min", "max"]).dropna()
        assert [
            cast(bound) for bound in (min_value, max_value) if bound is not None
        ] == [cast(bound) for bound in expected_bounds]


def test_three_way_split_keeps_positive_days_in_expected_proportions(
    spark, medium_dir, reports
):
    split_df = preparation.three_way_split(spark, medium_dir)
    positive_rows = [
        row[:5]
        for row in as_tuples(run_reference_sql("daily_rollup", medium_dir))
        if row[3] > 0
    ]
    assert_same_rows(split_df.drop("split"), positive_rows)
    date_range = {"first_date": "2022-09-01", "last_date": "2024-09-30"}
    assert reports["positive daily rows"] == {"rows": len(positive_rows), **date_range}

    split_pdf = split_df.toArrow().to_pandas()
    groups = [
        split_pdf,
        *(
            group
            for key in (split_pdf.store_id, split_pdf.date.astype(str).str[:7])
            for _, group in split_pdf.groupby(key)
        ),
    ]
    for group in groups:
        proportions = [
            (group.split == name).mean() for name in ("train", "validation", "test")
        ]
        np.testing.assert_allclose(
            proportions, (0.6, 0.2, 0.2), atol=2 / math.sqrt(len(group))
        )


def test_splits_depend_on_seed_but_not_partitioning(spark, small_dir):
    daily_df = aggregate_daily_quantities(Dataset(spark, small_dir).history).drop(
        "quantity"
    )
    assignments = set(split_train_validation_test(daily_df, 42).collect())
    assert (
        set(
            split_train_validation_test(
                daily_df.repartition(5).sortWithinPartitions("item_id"), 42
            ).collect()
        )
        == assignments
    )
    assert set(split_train_validation_test(daily_df, 1).collect()) != assignments
    with pytest.raises(ValueError, match="sum to 1"):
        split_train_validation_test(daily_df, 42, (0.6, 0.3, 0.2))


def test_folds_are_independent_of_split(spark, small_dir):
    train_df = split_train_validation_test(
        aggregate_daily_quantities(Dataset(spark, small_dir).history), 42
    ).where("split = 'train'")
    fold_sizes = dict(with_folds(train_df, 3, 42).groupBy("fold").count().collect())
    assert sorted(fold_sizes) == [0, 1, 2] and max(fold_sizes.values()) < 1.15 * min(
        fold_sizes.values()
    )
