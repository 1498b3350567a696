"""Jobs that monitor accuracy and drift, and validate requests and forecasts."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, weekday, when

from shelfcast.conventions import UNKNOWN
from shelfcast.functions.dates import in_month, shift_month
from shelfcast.operators import audit, evaluation
from shelfcast.operators.distributions import category_drift, population_stability_index
from shelfcast.operators.enrichment import parse_request_dates, with_products
from shelfcast.operators.rollups import (
    aggregate_daily_quantities,
    filter_date_range,
    drop_null_keys,
)
from shelfcast.plans.periods import BASELINE_START, HISTORY_END, HOLDOUT_MONTH
from shelfcast.reporting import log_metrics, observe_metrics
from shelfcast.sources.dataset import Dataset
from shelfcast.sources.outputs import JobOutput
from shelfcast.sources.schemas import FORECAST
from shelfcast.sources.workspace import materialize


def error_by_segment(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = BASELINE_START,
    month: date = HOLDOUT_MONTH,
) -> DataFrame:
    """Measure the mean baseline's errors on a held-out month: overall, by store and by department."""
    dataset = Dataset(spark, data_dir)
    train_df = filter_date_range(
        dataset.history, first_day, shift_month(month, 0) - timedelta(days=1)
    )
    scored_df = evaluation.with_mean_prediction(
        aggregate_daily_quantities(dataset.history.filter(in_month(month))), train_df
    )
    return evaluation.errors_by_segment(scored_df, dataset.catalog)


def forecast_error_drift(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = BASELINE_START,
    last_day: date = date(2024, 6, 30),
) -> DataFrame:
    """Follow, week by week, the error of a mean baseline that was never refitted after ``last_day``."""
    history_df = Dataset(spark, data_dir).history
    train_df = filter_date_range(history_df, first_day, last_day)
    holdout_df = history_df.filter(col("date") > last_day)
    return evaluation.errors_by_week(
        evaluation.with_mean_prediction(
            aggregate_daily_quantities(holdout_df), train_df
        )
    )


def rolling_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    last_month: date = HOLDOUT_MONTH,
    folds: int = 6,
    training_months: int = 10,
) -> DataFrame:
    """Test the mean baseline on successive months, each predicted only from the months before it."""
    return evaluation.rolling_backtest(
        Dataset(spark, data_dir).history, last_month, folds, training_months
    )


def distribution_drift(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = HOLDOUT_MONTH,
    forecast_csv: str | None = None,
) -> DataFrame:
    """Measure the drift (PSI) of recent quantities, recent prices and a forecast against sales before ``cutoff``."""
    dataset = Dataset(spark, data_dir, forecast_csv=forecast_csv)
    forecast_df = dataset.forecast.select(col("quantity").alias("forecast"))
    before_cutoff = col("date") < cutoff
    quantity = col("quantity")
    price = col("price_base")
    comparisons = {
        "quantity": (when(before_cutoff, quantity), when(~before_cutoff, quantity)),
        "price_base": (when(before_cutoff, price), when(~before_cutoff, price)),
        "forecast": (when(before_cutoff, quantity), col("forecast")),
    }
    return population_stability_index(
        dataset.history.unionByName(forecast_df, allowMissingColumns=True), comparisons
    )


def request_mix_drift(
    spark: SparkSession,
    data_dir: str,
    *,
    month: date = HOLDOUT_MONTH,
    requests_csv: str | None = None,
) -> DataFrame:
    """Compare the store, department and weekday distributions of the requests and the validation month.

    If they differ, validation error is a poor estimate of forecast error. A dimension's
    ``psi`` values sum to its population stability index.
    """
    dataset = Dataset(spark, data_dir, requests_csv)
    validation_df = aggregate_daily_quantities(dataset.history.filter(in_month(month)))
    requests_df = drop_null_keys(parse_request_dates(dataset.requests))
    dimensions = {
        "store": col("store_id"),
        "dept": coalesce("dept_name", lit(UNKNOWN)),
        "day_of_week": weekday("date"),
    }
    return category_drift(
        with_products(validation_df, dataset.catalog),
        with_products(requests_df, dataset.catalog),
        dimensions,
    )


def request_coverage_check(
    spark: SparkSession, data_dir: str, *, requests_csv: str | None = None
) -> DataFrame:
    """Check each request for overlap with the sales history and for features missing at scoring time."""
    dataset = Dataset(spark, data_dir, requests_csv)
    requests_df = parse_request_dates(dataset.requests)
    flagged_df = audit.with_coverage_flags(
        requests_df, dataset.history, dataset.catalog, dataset.stores, dataset.prices
    )
    flagged_df, observation = observe_metrics(
        flagged_df.select("row_id", *audit.COVERAGE_CHECKS),
        **audit.coverage_failure_counts(),
    )
    materialized_df = materialize(flagged_df)
    log_metrics("requests failing each check", **observation.get)
    return materialized_df


def forecast_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    forecast_csv: str | None = None,
    requests_csv: str | None = None,
) -> DataFrame:
    """Compute summary statistics for a forecast and its requests, including counts of suspect values."""
    dataset = Dataset(spark, data_dir, requests_csv, forecast_csv)
    return audit.audit_forecast(dataset.forecast, dataset.requests)


def forecast_plausibility_check(
    spark: SparkSession,
    data_dir: str,
    *,
    last_day: date = HISTORY_END,
    idle_days: int = 90,
    peak_factor: float = 2.0,
    forecast_csv: str | None = None,
    requests_csv: str | None = None,
) -> DataFrame:
    """Return the forecast rows that are implausible given their series' history, with the violated rule.

    The rules are 'negative', 'above_peak' (over ``peak_factor`` times the series' daily maximum),
    'discontinued' (positive despite no sales for ``idle_days``) and 'zero_while_selling'.
    """
    dataset = Dataset(spark, data_dir, requests_csv, forecast_csv)
    idle_since = last_day - timedelta(days=idle_days)
    return audit.find_implausible_forecasts(
        dataset.forecast, dataset.requests, dataset.history, idle_since, peak_factor
    )


def forecast_reconciliation(
    spark: SparkSession,
    data_dir: str,
    *,
    forecast_csv: str | None = None,
    requests_csv: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Report a forecast's missing and extra row ids, and publish all its rows as ``row_id,quantity``."""
    dataset = Dataset(spark, data_dir, requests_csv, forecast_csv)
    log_metrics(
        "forecast columns",
        required=list(FORECAST.required),
        found=dataset.table(FORECAST, whole=True).columns,
    )
    JobOutput(spark, output_dir).write_forecast(dataset.forecast)
    return audit.reconcile_forecast(dataset.forecast, dataset.requests)


def finalize_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    forecast_csv: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Clip a forecast at 0, fill missing values with its mean, and publish it sorted by row id."""
    final_df = audit.finalize_forecast(
        Dataset(spark, data_dir, forecast_csv=forecast_csv).forecast
    )
    JobOutput(spark, output_dir).write_forecast(final_df, ordered=True, verify=True)
    return final_df
