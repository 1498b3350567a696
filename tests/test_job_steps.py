"""Test job options, output files, reports and data checks against a small hand-computed dataset."""

from datetime import date

import pandas as pd
import pytest
from pyspark.sql.functions import col

from shelfcast.cli import main
from shelfcast.errors import DataCheckError, MissingColumnsError
from shelfcast.functions.metrics import mae
from shelfcast.jobs import JOBS
from shelfcast.operators import cleaning, splits
from shelfcast.operators.baselines import inverse_error_weights
from shelfcast.plans import (
    baselines,
    exploration,
    features,
    monitoring,
    preparation,
    pricing,
)
from shelfcast.sources.outputs import JobOutput
from tests.support import assert_same_rows, read_published_csv, read_published_forecast
from tests.tables import sales, write_tables


@pytest.fixture(scope="module")
def shop(tmp_path_factory) -> str:
    price_by_month = {1: 10.0, 3: 13.0, 4: None}
    return write_tables(
        tmp_path_factory.mktemp("shop"),
        offline_sales=sales(
            ("2023-11-30", "A", 1, 100.0, 8.0),
            ("2024-01-01", "A", 1, 2.0, 10.0),
            ("2024-01-02", "A", 1, 4.0, 12.0),
            ("2024-02-01", "A", 1, 9.0, 14.0),
            ("2024-09-30", "B", 1, -1.0, 5.0),
        ),
        online_sales=sales(("2024-01-01", "A", 1, 1.0, 11.0)),
        product_catalog=[
            (item, "D1", class_name, None, None, None, None)
            for item, class_name in zip("ABC", ("K1", "K2", "K2"))
        ],
        stores=[(1, "Mini", "Ash", 100.0), (3, "Maxi", "Elm", 900.0)],
        price_history=[
            (month, date(2024, month, 1), "A", 1, price)
            for month, price in price_by_month.items()
        ],
        forecast_requests=[
            (10, "A", 1, "01.10.2024"),
            (2, "B", 1, "01.10.2024"),
            (3, "C", 2, "01.10.2024"),
        ],
    )


@pytest.fixture
def csv_files(tmp_path) -> dict[str, str]:
    (tmp_path / "requests.csv").write_text(
        "row_id;item_id;store_id;date\n7;A;1;2.10.2024\n8;A;;02.10.2024\n"
    )
    (tmp_path / "given.csv").write_text(
        "remark,quantity,row_id\nhm,-3,10\n,NaN,9\n,2000,7\n"
    )
    return {
        "requests_csv": str(tmp_path / "requests.csv"),
        "forecast_csv": str(tmp_path / "given.csv"),
    }


def test_mean_baseline_publishes_and_reports(spark, shop, tmp_path, reports):
    forecast_df = baselines.mean_baseline_forecast(
        spark, shop, output_dir=str(tmp_path)
    )
    assert_same_rows(forecast_df, [(10, 4.0), (2, -1.0), (3, 0.0)])
    assert_same_rows(read_published_forecast(tmp_path), forecast_df)
    assert reports["mean baseline"] == {"sales_rows": 5, "series": 2}
    assert reports["forecast written"]["rows"] == 3


def test_median_baseline_accepts_date_range_and_requests_file(
    spark, shop, csv_files, reports
):
    options = {
        "first_day": date(2023, 1, 1),
        "last_day": date(2024, 1, 1),
        "requests_csv": csv_files["requests_csv"],
    }
    assert_same_rows(
        baselines.median_baseline_forecast(spark, shop, **options), [(7, 2.0), (8, 0.0)]
    )
    assert reports["median baseline"] == {"series": 1}


def test_series_averages_and_scores_are_published(spark, shop, tmp_path):
    baselines.series_averages(spark, shop, output_dir=str(tmp_path))
    header, rows = read_published_csv(tmp_path / "series_means")
    assert (header, sorted(rows)) == (
        ["store_id", "item_id", "monthly_avg"],
        [["1", "A", "4.0"], ["1", "B", "-1.0"]],
    )

    baselines.baseline_scoreboard(spark, shop, output_dir=str(tmp_path))
    header, rows = read_published_csv(tmp_path / "score_log")
    assert (header, [row[1] for row in rows]) == (
        ["file_name", "score", "notes"],
        ["1.0"] * 3,
    )


def test_inverse_error_weights():
    assert inverse_error_weights({"a": 1.0, "b": 3.0}) == pytest.approx(
        {"a": 0.75, "b": 0.25}
    )
    assert inverse_error_weights({"a": 0.0, "b": 3.0, "c": 0.0}) == {
        "a": 0.5,
        "b": 0.0,
        "c": 0.5,
    }
    assert inverse_error_weights({"a": None, "b": None}) == {"a": 0.5, "b": 0.5}


def test_price_imputation_applies_fallback_tiers_in_order(spark, shop, reports):
    common_rows = [(10, 13.0, "last"), (2, 5.0, "item")]
    assert_same_rows(
        pricing.request_price_imputation(spark, shop), [*common_rows, (3, 10.5, "dept")]
    )
    assert reports["prices missing after each tier"] == {
        "last": 2,
        "item": 1,
        "dept": 0,
        "overall": 0,
    }
    class_fallback_df = pricing.request_price_imputation(
        spark, shop, tiers=("item", "dept_class", "dept")
    )
    assert_same_rows(class_fallback_df, [*common_rows, (3, 5.0, "dept_class")])


def test_finalize_forecast_sorts_output_and_is_idempotent(
    spark, shop, tmp_path, csv_files, reports
):
    monitoring.finalize_forecast(
        spark, shop, forecast_csv=csv_files["forecast_csv"], output_dir=str(tmp_path)
    )
    assert read_published_forecast(tmp_path) == [(7, 2000.0), (9, 1000.0), (10, 0.0)]
    assert reports["file read back"] == {"rows": 3, "columns": ["row_id", "quantity"]}
    rerun_df = monitoring.finalize_forecast(
        spark, shop, forecast_csv=str(tmp_path / "forecast")
    )
    assert_same_rows(
        rerun_df, [(7, 2000.0, False), (9, 1000.0, False), (10, 0.0, False)]
    )


def test_audit_and_reconciliation_accept_csv_files(
    spark, shop, tmp_path, csv_files, reports
):
    audit = dict(monitoring.forecast_audit(spark, shop, **csv_files).collect())
    assert [
        audit[name] for name in ("missing", "negative", "above_1000", "distinct_date")
    ] == [1, 1, 1, 2]

    reconciliation_df = monitoring.forecast_reconciliation(
        spark, shop, **csv_files, output_dir=str(tmp_path)
    )
    assert_same_rows(reconciliation_df, [("missing", 1, [8]), ("extra", 2, [9, 10])])
    assert_same_rows(
        read_published_forecast(tmp_path), [(10, -3.0), (9, None), (7, 2000.0)]
    )
    required_columns = ["row_id", "quantity"]
    assert reports["forecast columns"] == {
        "required": required_columns,
        "found": [*required_columns, "remark"],
    }


def test_coverage_and_trimming_report_row_counts(spark, shop, reports):
    monitoring.request_coverage_check(spark, shop)
    expected_failures = {"has_history": 1, "in_stores": 1, "has_logged_price": 2}
    assert {
        name: count
        for name, count in reports["requests failing each check"].items()
        if count
    } == expected_failures
    preparation.trim_quantity_percentiles(spark, shop)
    assert reports["trimmed rows"] == {
        "before": 6,
        "after": 4,
        "smallest": 1.0,
        "largest": 9.0,
    }


def test_sample_datasets_are_published_with_related_tables(spark, shop, tmp_path):
    output = JobOutput(spark, str(tmp_path))
    sample_df = preparation.development_sample(
        spark, shop, size=2, output_dir=output.folder
    )
    assert sorted(row.row_key for row in sample_df.collect()) == [
        "0",
        "0",
        "1",
        "1",
        "A",
    ]
    assert_same_rows(output.read_table("stores"), [(1, "Mini", "Ash", 100.0)])
    assert_same_rows(
        preparation.enriched_sales(spark, output.folder).select("dept_name", "city"),
        [("D1", "Ash")] * 3,
    )

    history_df = preparation.first_series_history(
        spark, shop, count=2, output_dir=output.folder
    )
    assert_same_rows(history_df.select("series_rank", "item_id"), [(1, "B")])
    assert_same_rows(output.read_table("trial_requests").select("row_id"), [(2,), (3,)])


def test_exploration_report_tables_match_individual_jobs(spark, shop, tmp_path):
    exploration.sales_exploration_report(spark, shop, output_dir=str(tmp_path))
    names = [
        "correlation_matrix",
        "monthly_activity_growth",
        "quantity_box_stats",
        "quantity_histogram",
    ]
    names += ["top_categories"]
    assert sorted(path.name for path in tmp_path.iterdir()) == names
    for name in names:
        assert_same_rows(
            JobOutput(spark, str(tmp_path)).read_table(name), JOBS[name](spark, shop)
        )


def test_feature_matrix_overwrites_previous_output(spark, shop, awkward_dir, tmp_path):
    for data_dir in (awkward_dir, shop):
        features.feature_matrix(spark, data_dir, output_dir=str(tmp_path))
    assert JobOutput(spark, str(tmp_path)).read_table("feature_matrix").count() == 5


def test_error_lists_missing_columns(spark, tmp_path):
    data_dir = write_tables(tmp_path)
    pd.DataFrame({"item_id": ["a"]}).to_parquet(tmp_path / "product_catalog.parquet")
    with pytest.raises(
        MissingColumnsError,
        match="product_catalog lacks required columns: dept_name, class_name",
    ):
        preparation.enriched_sales(spark, data_dir)


def test_data_checks_raise_on_invalid_data(spark):
    day = date(2024, 9, 1)
    df = spark.createDataFrame(
        [(day, "train", 1.0), (day, "validation", 2.0)],
        "date date, split string, x_z double",
    )
    with pytest.raises(DataCheckError, match="Training runs to 2024-09-01"):
        splits.check_temporal_order(df)
    with pytest.raises(DataCheckError, match="not unique"):
        splits.check_unique_keys(df, ["date"])
    with pytest.raises(DataCheckError, match="x is badly scaled"):
        cleaning.validate_scaled_columns(df.withColumn("x_unit", col("x_z") - 1), ["x"])


def test_cli_runs_job(spark, shop, tmp_path):
    result_path = str(tmp_path / "result")
    options = [
        "--first-day",
        "2024-01-02",
        "--output-dir",
        str(tmp_path),
        "--result",
        result_path,
    ]
    main(["mean_baseline_forecast", shop, *options])
    assert_same_rows(spark.read.parquet(result_path), [(10, 6.5), (2, -1.0), (3, 0.0)])
    assert_same_rows(read_published_forecast(tmp_path), spark.read.parquet(result_path))
