"""Jobs for baseline forecasts, their output tables, and a weighted blend of the baselines."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import avg, col, concat, format_string, lit

from shelfcast.concurrency import run_steps_concurrently
from shelfcast.conventions import SERIES_KEYS
from shelfcast.functions.dates import in_month, shift_month
from shelfcast.functions.metrics import mae, r2, rmse
from shelfcast.functions.numbers import row_count, total
from shelfcast.operators import baselines
from shelfcast.operators.baselines import BASELINES
from shelfcast.operators.enrichment import parse_request_dates
from shelfcast.operators.evaluation import compare_models
from shelfcast.operators.ranking import top_rows
from shelfcast.operators.rollups import aggregate_daily_quantities, filter_date_range
from shelfcast.plans.periods import BASELINE_START, HISTORY_END, HOLDOUT_MONTH
from shelfcast.reporting import log_metrics, observe_metrics
from shelfcast.sources.dataset import Dataset
from shelfcast.sources.outputs import JobOutput
from shelfcast.sources.workspace import materialize


def mean_baseline_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = BASELINE_START,
    last_day: date = HISTORY_END,
    requests_csv: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Forecast each request with the mean quantity of its series' sales in a date range, or 0 if none."""
    dataset = Dataset(spark, data_dir, requests_csv)
    means_df = baselines.series_means(
        filter_date_range(dataset.history, first_day, last_day)
    )
    means_df, observation = observe_metrics(
        means_df, sales_rows=total("sale_rows"), series=row_count()
    )
    baseline_df = materialize(means_df.drop("sale_rows"))
    log_metrics("mean baseline", **observation.get)
    return JobOutput(spark, output_dir).write_forecast(
        baselines.series_forecast(dataset.requests, baseline_df)
    )


def median_baseline_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = BASELINE_START,
    last_day: date = HISTORY_END,
    requests_csv: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Forecast each request with the median quantity of its series' sales in a date range, or 0 if none."""
    dataset = Dataset(spark, data_dir, requests_csv)
    averages_df = baselines.series_averages(
        filter_date_range(dataset.history, first_day, last_day)
    )
    medians_df, observation = observe_metrics(
        averages_df.select(*SERIES_KEYS, col("median_quantity").alias("quantity")),
        series=row_count(),
    )
    baseline_df = materialize(medians_df)
    log_metrics("median baseline", **observation.get)
    return JobOutput(spark, output_dir).write_forecast(
        baselines.series_forecast(dataset.requests, baseline_df)
    )


def series_averages(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = BASELINE_START,
    last_day: date = HISTORY_END,
    output_dir: str | None = None,
) -> DataFrame:
    """Write each series' mean (``monthly_avg``) and median quantity per sale, and export the means as CSV."""
    output = JobOutput(spark, output_dir)
    averages_df = baselines.series_averages(
        filter_date_range(Dataset(spark, data_dir).history, first_day, last_day)
    )
    columns = (
        "store_id",
        "item_id",
        col("mean_quantity").alias("monthly_avg"),
        "median_quantity",
    )
    written_df = output.write_table("series_averages", averages_df.select(*columns))
    output.write_csv("series_means", written_df.drop("median_quantity"))
    return written_df


def month_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' mean quantity per month of the year, and the unweighted mean of those means."""
    means_df = baselines.monthly_means(Dataset(spark, data_dir).history)
    return means_df.withColumn(
        "mean_of_months", avg("month_mean").over(Window.partitionBy(*SERIES_KEYS))
    )


def month_baseline_forecast(
    spark: SparkSession, data_dir: str, *, requests_csv: str | None = None
) -> DataFrame:
    """Forecast each request with its series' month-of-year mean, falling back to the mean across months."""
    dataset = Dataset(spark, data_dir, requests_csv)
    forecast_df = baselines.with_month_baseline(
        parse_request_dates(dataset.requests), dataset.history
    )
    return forecast_df.select(
        "row_id",
        col("month_quantity").alias("quantity"),
        col("month_source").alias("source"),
    )


def moving_average_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    last_day: date = HISTORY_END,
    requests_csv: str | None = None,
) -> DataFrame:
    """Forecast each request with its series' mean daily sales in the last 7 and 30 days, or 0 if none."""
    dataset = Dataset(spark, data_dir, requests_csv)
    return baselines.series_forecast(
        dataset.requests, baselines.moving_averages(dataset.history, last_day, (7, 30))
    )


def baseline_scoreboard(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = BASELINE_START,
    month: date = HOLDOUT_MONTH,
    output_dir: str | None = None,
) -> DataFrame:
    """Rank the mean, median and month baselines on a holdout month, and write the scores to a CSV log."""
    scores_df = _evaluate_baselines(Dataset(spark, data_dir).history, first_day, month)
    ranked_df = materialize(top_rows(scores_df, ["rmse", "model"], len(BASELINES)))
    score_log_df = ranked_df.select(
        concat("model", lit("_baseline_forecast")).alias("file_name"),
        col("rmse").alias("score"),
        format_string(f"RMSE on %d daily rows of {month:%Y-%m}", "row_count").alias(
            "notes"
        ),
    )
    JobOutput(spark, output_dir).write_csv("score_log", score_log_df)
    return ranked_df


def weighted_blend_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = BASELINE_START,
    last_day: date = HISTORY_END,
    requests_csv: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Blend the three baselines, each weighted by the inverse of its RMSE on the last month."""
    dataset = Dataset(spark, data_dir, requests_csv)
    history_df = dataset.history
    prediction_cols = {name: col(f"{name}_quantity") for name in BASELINES}

    def compute_rmse_by_model() -> dict[str, float | None]:
        return dict(
            _evaluate_baselines(history_df, first_day, last_day)
            .select("model", "rmse")
            .collect()
        )

    def compute_forecasts() -> DataFrame:
        predictions_df = baselines.with_baselines(
            parse_request_dates(dataset.requests), history_df, first_day, last_day
        )
        return materialize(predictions_df.select("row_id", *prediction_cols.values()))

    rmse_by_model, forecasts_df = run_steps_concurrently(
        spark, compute_rmse_by_model, compute_forecasts
    )
    weights = baselines.inverse_error_weights(rmse_by_model)
    log_metrics("blend weights", **weights)
    blended_df = forecasts_df.withColumn(
        "quantity",
        sum(column * weights[name] for name, column in prediction_cols.items()),
    )
    JobOutput(spark, output_dir).write_forecast(blended_df)
    return blended_df


def _evaluate_baselines(
    history_df: DataFrame, first_day: date, month: date
) -> DataFrame:
    """Return each baseline's error metrics on one month's daily rows, fitting only on earlier sales."""
    last_day = shift_month(month, 0) - timedelta(days=1)
    actuals_df = aggregate_daily_quantities(history_df.filter(in_month(month)))
    predictions_df = baselines.with_baselines(
        actuals_df, history_df.filter(col("date") <= last_day), first_day, last_day
    )
    return compare_models(
        predictions_df,
        {name: f"{name}_quantity" for name in BASELINES},
        (rmse, mae, r2),
    )
