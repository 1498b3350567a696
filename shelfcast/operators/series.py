"""Statistics and features for item-store time series."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    asc_nulls_last,
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    isnotnull,
    lag,
    lit,
    sequence,
    try_divide,
    unix_date,
    when,
)

from shelfcast.conventions import CHANNELS, DAILY_KEYS, SERIES_KEYS
from shelfcast.functions.dates import month_start
from shelfcast.functions.numbers import row_count, sample_std
from shelfcast.operators.joins import lookup_join
from shelfcast.operators.ranking import top_rows
from shelfcast.operators.rollups import drop_null_keys
from shelfcast.reporting import collect_metrics

LAG_DAYS = (1, 7, 30)
ROLLING_DAYS = (7, 30)
RECENT_SALES_COLUMNS = (
    *(f"lag_{days}" for days in LAG_DAYS),
    *(f"mean_{days}" for days in ROLLING_DAYS),
)
PRIOR_SALES_COLUMNS = (*(f"prior_{days}" for days in ROLLING_DAYS), "prior_all")

_MIN_DAYS_IN_MONTH = 28

SERIES_STAT_COLUMNS = ("qty_mean", "qty_std", "qty_max", "price_mean", "price_std")
_STDDEV_COLUMNS = ("qty_std", "price_std")


def drop_null_series_keys(df: DataFrame) -> DataFrame:
    """Drop rows with a null ``item_id`` or ``store_id``."""
    return df.filter(isnotnull("item_id") & isnotnull("store_id"))


def series_inventory(history_df: DataFrame) -> DataFrame:
    """Return each series' row count per channel, number of days with sales, and date range."""
    grouped_by_day = drop_null_series_keys(history_df).groupBy(*DAILY_KEYS)
    daily_counts_df = grouped_by_day.agg(
        *(count_if(col("channel") == channel).alias(channel) for channel in CHANNELS)
    )
    return daily_counts_df.groupBy(*SERIES_KEYS).agg(
        *(F.sum(channel).alias(f"{channel}_rows") for channel in CHANNELS),
        count("date").alias("sale_days"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def select_first_series(df: DataFrame, limit: int, order: str) -> DataFrame:
    """Return the first ``limit`` series and their ``series_rank``, sorted by the unique column ``order``."""
    first_seen_df = (
        drop_null_series_keys(df).groupBy(*SERIES_KEYS).agg(F.min(order).alias(order))
    )
    return top_rows(first_seen_df, [order], limit, "series_rank").drop(order)


def series_stats(history_df: DataFrame) -> DataFrame:
    """Aggregate individual sales into ``SERIES_STAT_COLUMNS`` and a ``sale_rows`` count per series."""
    return (
        drop_null_series_keys(history_df)
        .groupBy(*SERIES_KEYS)
        .agg(
            avg("quantity").alias("qty_mean"),
            sample_std("quantity").alias("qty_std"),
            F.max("quantity").alias("qty_max"),
            avg("price_base").alias("price_mean"),
            sample_std("price_base").alias("price_std"),
            row_count().alias("sale_rows"),
        )
    )


def compute_default_stats(
    stats_df: DataFrame, weight: str = "sale_rows"
) -> dict[str, float | None]:
    """Return imputation defaults: 0 for standard deviations, otherwise the weighted mean across series."""

    def weighted_mean(name: str) -> Column:
        return try_divide(
            F.sum(col(name) * col(weight)), F.sum(when(isnotnull(name), col(weight)))
        )

    mean_exprs = {
        name: weighted_mean(name)
        for name in SERIES_STAT_COLUMNS
        if name not in _STDDEV_COLUMNS
    }
    return collect_metrics(stats_df, **mean_exprs) | dict.fromkeys(_STDDEV_COLUMNS, 0.0)


def with_series_stats(
    df: DataFrame, stats_df: DataFrame, defaults: Mapping[str, float | None]
) -> DataFrame:
    """Join series statistics to each row, filling nulls from ``defaults``."""
    joined_df = lookup_join(
        df, stats_df.select(*SERIES_KEYS, *SERIES_STAT_COLUMNS), SERIES_KEYS
    )
    return joined_df.withColumns(
        {name: coalesce(name, lit(defaults[name])) for name in SERIES_STAT_COLUMNS}
    )


def with_lags(daily_df: DataFrame, lags: Sequence[int] = LAG_DAYS) -> DataFrame:
    """Add ``lag_N``: the quantity exactly N calendar days earlier, null if that day has no row."""
    return daily_df.withColumns(
        {
            f"lag_{days}": F.max("quantity").over(_trailing_window(days, days))
            for days in lags
        }
    )


def with_rolling_means(
    daily_df: DataFrame, window_sizes: Sequence[int] = ROLLING_DAYS
) -> DataFrame:
    """Add ``mean_N``: the mean quantity of the rows 1 to N calendar days earlier, null if none."""
    return daily_df.withColumns(
        {
            f"mean_{days}": avg("quantity").over(_trailing_window(days, 1))
            for days in window_sizes
        }
    )


def with_recent_sales(daily_df: DataFrame) -> DataFrame:
    """Add all ``RECENT_SALES_COLUMNS``. They share one shuffle and one sort."""
    return with_rolling_means(with_lags(daily_df))


def with_prior_sales(df: DataFrame, daily_df: DataFrame) -> DataFrame:
    """Add ``PRIOR_SALES_COLUMNS``: the series' trailing and all-time mean daily quantity before the row's month.

    A mean is null if its period has no daily rows. Each series and month is computed once, however many
    rows share it. Recent days are exploded to the months whose lookback period includes them and then
    aggregated, which avoids a sliding window over the daily rows.
    """
    target_months_df = (
        drop_null_keys(df)
        .select(*SERIES_KEYS, month_start("date").alias("date"))
        .distinct()
    )
    timeline_df = target_months_df.withColumn("is_asked", lit(True)).unionByName(
        daily_df.select(*DAILY_KEYS, "quantity"), allowMissingColumns=True
    )
    series_window = Window.partitionBy(*SERIES_KEYS).orderBy(
        "date", asc_nulls_last("is_asked")
    )
    cumulative_mean = avg("quantity").over(
        series_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    month_offsets = sequence(
        lit(1), lit(math.ceil(max(ROLLING_DAYS) / _MIN_DAYS_IN_MONTH))
    )
    is_target_month = col("is_asked")
    age_days = datediff("month_start", "date")
    trailing_means = (
        avg(when(age_days <= days, col("quantity"))).alias(f"prior_{days}")
        for days in ROLLING_DAYS
    )
    prior_sales_df = (
        timeline_df.withColumn("prior_all", when(is_target_month, cumulative_mean))
        .withColumn(
            "ahead", explode(when(is_target_month, lit([0])).otherwise(month_offsets))
        )
        .withColumn("month_start", add_months(month_start("date"), "ahead"))
        .filter(age_days <= max(ROLLING_DAYS))
        .groupBy(*SERIES_KEYS, "month_start")
        .agg(*trailing_means, F.max("prior_all").alias("prior_all"))
        .filter(isnotnull("prior_all"))
    )
    with_month_df = df.withColumn("month_start", month_start("date"))
    return lookup_join(
        with_month_df, prior_sales_df, [*SERIES_KEYS, "month_start"]
    ).drop("month_start")


def date_gaps(history_df: DataFrame) -> DataFrame:
    """Return one row per range of consecutive missing dates between two observed dates of a series."""
    dates_df = drop_null_keys(history_df).select(*DAILY_KEYS).distinct()
    lagged_df = dates_df.withColumn(
        "previous", lag("date").over(Window.partitionBy(*SERIES_KEYS).orderBy("date"))
    )
    gaps_df = lagged_df.select(
        *SERIES_KEYS,
        date_add("previous", 1).alias("gap_start"),
        date_sub("date", 1).alias("gap_end"),
        (datediff("date", "previous") - 1).alias("missing_days"),
    )
    return gaps_df.filter(col("missing_days") > 0)


def _trailing_window(max_lag_days: int, min_lag_days: int) -> WindowSpec:
    return (
        Window.partitionBy(*SERIES_KEYS)
        .orderBy(unix_date("date"))
        .rangeBetween(-max_lag_days, -min_lag_days)
    )
