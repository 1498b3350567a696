"""Baseline forecasts from each series' historical mean, median or monthly profile.

Each baseline is fitted as a table with one row per series and applied with a lookup join.
"""

from collections.abc import Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, coalesce, col, count, get, isnotnull, when

from shelfcast.conventions import SERIES_KEYS
from shelfcast.functions.numbers import clip_lower, coalesce_zero
from shelfcast.operators.joins import lookup_join
from shelfcast.operators.quantiles import aggregate_with_median
from shelfcast.operators.rollups import (
    aggregate_daily_quantities,
    filter_date_range,
    drop_null_keys,
)
from shelfcast.operators.series import drop_null_series_keys

BASELINES = ("mean", "median", "month")


def series_means(sales_df: DataFrame) -> DataFrame:
    """Return the mean ``quantity`` and ``sale_rows`` count per series, ignoring nulls. Supports streaming DataFrames."""
    valid_df = drop_null_series_keys(sales_df).filter(isnotnull("quantity"))
    return valid_df.groupBy(*SERIES_KEYS).agg(
        avg("quantity").alias("quantity"), count("quantity").alias("sale_rows")
    )


def series_averages(sales_df: DataFrame) -> DataFrame:
    """Return the ``mean_quantity`` and exact ``median_quantity`` per series, over individual sales rows."""
    mean = avg("quantity").alias("mean_quantity")
    return aggregate_with_median(
        sales_df, SERIES_KEYS, "quantity", "median_quantity", mean
    )


def series_forecast(requests_df: DataFrame, baseline_df: DataFrame) -> DataFrame:
    """Return each request's ``row_id`` with its series' values from ``baseline_df``, defaulting to 0."""
    value_cols = [
        coalesce_zero(name).alias(name)
        for name in baseline_df.columns
        if name not in SERIES_KEYS
    ]
    return lookup_join(
        requests_df.select("row_id", *SERIES_KEYS), baseline_df, SERIES_KEYS
    ).select("row_id", *value_cols)


def moving_averages(
    history_df: DataFrame, last_day: date, window_sizes: Sequence[int]
) -> DataFrame:
    """Return ``quantity_N`` per series: the mean of its daily rows in the N-day window ending on ``last_day``."""
    window_starts = {size: last_day - timedelta(days=size - 1) for size in window_sizes}
    daily_df = aggregate_daily_quantities(
        filter_date_range(history_df, min(window_starts.values()), last_day)
    )
    return daily_df.groupBy(*SERIES_KEYS).agg(
        *(
            avg(when(col("date") >= start, col("quantity"))).alias(f"quantity_{size}")
            for size, start in window_starts.items()
        )
    )


def monthly_means(history_df: DataFrame) -> DataFrame:
    """Return the ``month_mean`` of individual sales rows per series and calendar ``month``, across all years."""
    valid_df = drop_null_keys(history_df).filter(isnotnull("quantity"))
    return valid_df.groupBy(*SERIES_KEYS, F.month("date").alias("month")).agg(
        avg("quantity").alias("month_mean")
    )


def with_month_baseline(df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Add ``month_quantity`` and its ``month_source`` to rows with series keys and a date.

    Uses the series' mean for the row's month ('month'), falling back to the mean of its monthly means
    ('series'). Negative values are clipped to 0. The value is null ('none') without history or a date.
    """
    profiles_df = (
        monthly_means(history_df)
        .groupBy(*SERIES_KEYS)
        .agg(
            array(*(_mean_for_month(month) for month in range(1, 13))).alias(
                "_by_month"
            ),
            avg("month_mean").alias("_of_months"),
        )
    )
    month_mean = get("_by_month", F.month("date") - 1)
    fallback_mean = when(isnotnull("date"), col("_of_months"))
    source = (
        when(month_mean.isNotNull(), "month")
        .when(fallback_mean.isNotNull(), "series")
        .otherwise("none")
    )
    return (
        lookup_join(df, profiles_df, SERIES_KEYS)
        .withColumns(
            {
                "month_quantity": clip_lower(coalesce(month_mean, fallback_mean), 0.0),
                "month_source": source,
            }
        )
        .drop("_by_month", "_of_months")
    )


def with_baselines(
    df: DataFrame, history_df: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Add a ``NAME_quantity`` column for each of the ``BASELINES``, filling nulls with 0.

    The mean and median use the given date range; the monthly profile uses the full history.
    """
    averages_df = series_averages(filter_date_range(history_df, first_day, last_day))
    predictions_df = with_month_baseline(
        lookup_join(df, averages_df, SERIES_KEYS), history_df
    ).drop("month_source")
    return predictions_df.fillna(0.0, [f"{name}_quantity" for name in BASELINES])


def inverse_error_weights(errors: Mapping[str, float | None]) -> dict[str, float]:
    """Return inverse-error blend weights that sum to 1. Any models with a zero or missing error split all the weight."""
    zero_or_unscored = {name for name, error in errors.items() if not error}
    raw_weights = {
        name: float(name in zero_or_unscored) if zero_or_unscored else 1 / error
        for name, error in errors.items()
    }
    return {
        name: weight / sum(raw_weights.values()) for name, weight in raw_weights.items()
    }


def _mean_for_month(month: int) -> Column:
    return F.max(when(col("month") == month, col("month_mean")))
