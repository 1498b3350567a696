"""Outlier removal, imputation, scaling and bucketing."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    explode,
    lit,
    struct,
    to_json,
    when,
)

from shelfcast.errors import DataCheckError
from shelfcast.functions.numbers import coalesce_false, sample_std
from shelfcast.functions.reshape import explode_records
from shelfcast.operators.joins import lookup_join
from shelfcast.operators.quantiles import (
    QUARTILES,
    aggregate_with_median,
    exact_quantiles,
)
from shelfcast.reporting import collect_metrics
from shelfcast.sources.workspace import materialize

IQR_MULTIPLIER = 1.5

# IQR fences are subject to floating-point error, so values within this tolerance are not outliers.
FENCE_TOLERANCE = 1e-6

_SCALING_TOLERANCE = 1e-6


def within_percentiles(
    df: DataFrame, column: str, lower: float = 0.01, upper: float = 0.99
) -> Column:
    """Return a predicate for values between the column's exact percentiles in ``df``, inclusive."""
    lower_bound, upper_bound = exact_quantiles(
        df, {column: col(column)}, (lower, upper)
    )[column]
    return col(column).between(lit(lower_bound), lit(upper_bound))


def is_iqr_outlier(value: Column, q1: float | None, q3: float | None) -> Column:
    """Return a non-null predicate for values more than 1.5 * IQR below Q1 or above Q3."""
    if q1 is None or q3 is None:
        return lit(False)
    margin = IQR_MULTIPLIER * (q3 - q1)
    return coalesce_false(
        ~value.between(q1 - margin - FENCE_TOLERANCE, q3 + margin + FENCE_TOLERANCE)
    )


def remove_iqr_outliers(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with an outlier in any of the columns. All fences are computed on the unfiltered input."""
    quartiles = exact_quantiles(df, {name: col(name) for name in columns}, (0.25, 0.75))
    for name, (q1, q3) in quartiles.items():
        df = df.filter(~is_iqr_outlier(col(name), q1, q3))
    return df


def count_edges_below(value: Column, edges: Sequence[float | None]) -> Column:
    """Count the ascending bin edges strictly below the value. Returns null for a null value."""
    count = when(value.isNull(), None)
    for index, edge in enumerate(edges):
        count = count.when(value <= lit(edge), index)
    return count.otherwise(len(edges))


def with_quartile_bucket(df: DataFrame, column: str, output_col: str) -> DataFrame:
    """Add the column's quartile bucket (1 to 4) over all rows. Values on an edge go to the lower bucket."""
    edges = exact_quantiles(df, {column: col(column)}, QUARTILES)[column]
    return df.withColumn(output_col, count_edges_below(col(column), edges) + 1)


def impute_mean(df: DataFrame, column: str) -> DataFrame:
    """Fill nulls in the column with the mean of its non-null values."""
    return df.withColumn(
        column, coalesce(column, lit(collect_metrics(df, mean=avg(column))["mean"]))
    )


def impute_by_group(
    df: DataFrame, columns: Sequence[str], hierarchy: Sequence[str]
) -> DataFrame:
    """Fill nulls with the median of the most specific group that has non-null values.

    Groups by all ``hierarchy`` columns first, then by all but the last, and so on, falling back
    to the global median. Imputed values are never used to compute a median.
    """
    group_keys = [
        to_json(
            array(lit(""), *(col(name).cast("string") for name in hierarchy[:depth]))
        )
        for depth in range(len(hierarchy), -1, -1)
    ]
    values_df = (
        df.select(explode(array(*group_keys)).alias("_group"), *columns)
        .select(
            "_group",
            explode_records({"column": name, "value": col(name)} for name in columns),
        )
        .dropna()
    )
    medians_df = aggregate_with_median(
        values_df, ["_group", "column"], "value", "median"
    )
    pivot_exprs = (
        F.max(when(col("column") == name, col("median"))).alias(name)
        for name in columns
    )
    fill_values_df = materialize(
        medians_df.groupBy("_group").agg(struct(*pivot_exprs).alias("_fills"))
    )
    fill_exprs = {name: coalesce(name, col("_fills")[name]) for name in columns}
    *level_keys, global_key = group_keys
    for key in level_keys:
        df = (
            lookup_join(df.withColumn("_group", key), fill_values_df, ["_group"])
            .withColumns(fill_exprs)
            .drop("_group", "_fills")
        )
    global_medians = (
        fill_values_df.filter(col("_group") == global_key).select("_fills").scalar()
    )
    return (
        df.withColumn("_fills", global_medians).withColumns(fill_exprs).drop("_fills")
    )


def with_scaled_columns(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """For each ``prefix: column``, add the z-score ``prefix_z`` and the min-max scaled ``prefix_unit``.

    A constant column scales to 0.
    """
    stats = collect_metrics(
        df, **{prefix: _scaling_stats(name, name) for prefix, name in columns.items()}
    )
    for prefix, name in columns.items():
        mean, std, min_value, max_value = stats[prefix]
        value = col(name)
        zero_or_null = when(value.isNotNull(), 0.0)
        df = df.withColumns(
            {
                f"{prefix}_z": (value - mean) / std if std else zero_or_null,
                f"{prefix}_unit": (
                    (value - min_value) / (max_value - min_value)
                    if std
                    else zero_or_null
                ),
            }
        )
    return df


def validate_scaled_columns(scaled_df: DataFrame, prefixes: Sequence[str]) -> None:
    """Raise ``DataCheckError`` unless z-scores have mean 0 and stddev 1 and min-max values are in [0, 1]."""
    stats = collect_metrics(
        scaled_df,
        **{
            prefix: _scaling_stats(f"{prefix}_z", f"{prefix}_unit")
            for prefix in prefixes
        },
    )
    for prefix, (mean, std, min_value, max_value) in stats.items():
        if mean is None:
            continue
        expected_std = 1.0 if min_value < max_value else 0.0
        if (
            max(abs(mean), abs((std or 0.0) - expected_std)) > _SCALING_TOLERANCE
            or min_value < 0
            or max_value > 1
        ):
            raise DataCheckError(
                f"{prefix} is badly scaled: mean {mean}, deviation {std}, range {min_value} to {max_value}"
            )


def _scaling_stats(mean_std_col: str, min_max_col: str) -> Column:
    return array(
        avg(mean_std_col),
        sample_std(mean_std_col),
        F.min(min_max_col),
        F.max(min_max_col),
    )
