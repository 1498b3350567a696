"""Exploratory analysis: profiles, totals, distributions and correlations."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, lit, when

from shelfcast.concurrency import run_concurrently
from shelfcast.conventions import CHANNELS, MEASURE_COLUMNS
from shelfcast.functions.dates import DATE_PARTS, date_parts, month_start, year_month
from shelfcast.functions.numbers import row_count
from shelfcast.functions.reshape import alias_columns
from shelfcast.operators import correlation, dimensions, distributions, profiling
from shelfcast.operators.cleaning import within_percentiles
from shelfcast.operators.quantiles import exact_quantiles
from shelfcast.operators.ranking import top_per_group, top_rows, with_position
from shelfcast.operators.rollups import sum_quantity_by_key
from shelfcast.sources import schemas
from shelfcast.sources.dataset import Dataset
from shelfcast.sources.outputs import JobOutput
from shelfcast.sources.workspace import materialize

HISTOGRAM_BINS = 50
TOP_CATEGORIES = 5

PROFILED_TABLES = (
    "offline_sales",
    "online_sales",
    "product_catalog",
    "stores",
    "price_history",
    "discounts_history",
    "forecast_requests",
)


def table_profile(
    spark: SparkSession, data_dir: str, *, tables: Sequence[str] = PROFILED_TABLES
) -> DataFrame:
    """Return the data type, value count and null count of every column in the given tables.

    Any table in ``data_dir`` can be profiled, even if it has no registered schema.
    """
    return _profile_tables(Dataset(spark, data_dir), tables, profiling.table_profile)


def column_value_ranges(
    spark: SparkSession, data_dir: str, *, tables: Sequence[str] = PROFILED_TABLES
) -> DataFrame:
    """Return the distinct count, minimum and maximum of every column in the given tables."""
    return _profile_tables(Dataset(spark, data_dir), tables, profiling.value_ranges)


def sales_preview(spark: SparkSession, data_dir: str, *, count: int = 5) -> DataFrame:
    """Return the first and last ``count`` sales per channel in arrival order, ranked within each ``edge``."""
    history_df = Dataset(spark, data_dir).history
    preview_dfs = (
        top_rows(
            history_df.filter(col("channel") == channel), [sort_fn("line_id")], count
        ).withColumn("edge", lit(edge))
        for channel in CHANNELS
        for edge, sort_fn in (("first", asc), ("last", desc))
    )
    return reduce(DataFrame.unionByName, preview_dfs)


def data_quality_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values, non-positive quantities, unmatched IDs and duplicates per channel and month."""
    dataset = Dataset(spark, data_dir)
    return profiling.quality_by_month(dataset.history, dataset.catalog, dataset.stores)


def daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum offline sales quantity by day."""
    return sum_quantity_by_key(Dataset(spark, data_dir).offline, "date")


def monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum offline sales quantity by calendar month."""
    totals_df = sum_quantity_by_key(
        Dataset(spark, data_dir).offline.withColumn("month", month_start("date")),
        "month",
    )
    return totals_df.select(year_month("month").alias("year_month"), "total_quantity")


def item_totals_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank items by offline sales quantity. Totals are rounded so floating-point error cannot break ties."""
    totals_df = sum_quantity_by_key(Dataset(spark, data_dir).offline, "item_id")
    rounded_df = totals_df.withColumn("total_quantity", F.round("total_quantity", 3))
    return with_position(
        rounded_df, [desc("total_quantity"), "item_id"], "rank", start=1
    )


def item_totals_iqr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the interquartile range (IQR) of total offline sales quantity per item."""
    totals_df = materialize(
        sum_quantity_by_key(Dataset(spark, data_dir).offline, "item_id").drop("item_id")
    )
    quartiles = exact_quantiles(
        totals_df, {"total": col("total_quantity")}, (0.25, 0.75)
    )["total"]
    q1, q3 = (lit(quartile).cast("double") for quartile in quartiles)
    return totals_df.agg(
        *alias_columns({"item_count": row_count(), "q1": q1, "q3": q3, "iqr": q3 - q1})
    )


def category_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean quantity per sale for every channel, department, class, store format and city."""
    return _category_means(Dataset(spark, data_dir))


def top_categories(
    spark: SparkSession, data_dir: str, *, count: int = TOP_CATEGORIES
) -> DataFrame:
    """Find the channels, departments, classes, formats and cities with the highest mean quantity per sale."""
    return _top_categories(Dataset(spark, data_dir), count)


def sales_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise quantity, price and amount per channel: count, mean, standard deviation, range and quartiles."""
    samples = {
        (channel, name): _value_for_channel(channel, col(name))
        for channel in CHANNELS
        for name in MEASURE_COLUMNS
    }
    return distributions.describe_samples(
        Dataset(spark, data_dir).history, ["channel", "column_name"], samples
    )


def approx_sales_quantiles(
    spark: SparkSession, data_dir: str, *, accuracy: int = 5000
) -> DataFrame:
    """Estimate the outlier bounds and quartiles of quantity, price and amount in a single pass."""
    samples = {(name,): col(name) for name in MEASURE_COLUMNS}
    history_df = Dataset(spark, data_dir).history
    return distributions.approx_percentiles(
        history_df, ["column_name"], samples, (1, 25, 50, 75, 99), accuracy
    )


def approx_monthly_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of active items and series, per month and overall."""
    return profiling.approx_activity(Dataset(spark, data_dir).history)


def quantity_histogram(
    spark: SparkSession, data_dir: str, *, bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Count sales in equal-width quantity bins, before and after trimming the top and bottom 1%."""
    return _OutlierStages(Dataset(spark, data_dir).history).histogram(bins)


def quantity_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics of quantity per channel, before and after trimming the top and bottom 1%."""
    return _OutlierStages(Dataset(spark, data_dir).history).box_stats()


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate quantity, price, amount and date parts, with and without quantity outliers."""
    return _OutlierStages(Dataset(spark, data_dir).history).correlations()


def monthly_activity_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly volume, active stores and items, and growth, excluding quantity outliers."""
    return _OutlierStages(Dataset(spark, data_dir).history).monthly_growth()


def sales_exploration_report(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the five exploratory analysis tables, and return a summary of monthly activity."""
    dataset = Dataset(spark, data_dir)
    output = JobOutput(spark, output_dir)
    stages = _OutlierStages(dataset.history)
    builders = {
        "quantity_histogram": lambda: stages.histogram(HISTOGRAM_BINS),
        "quantity_box_stats": stages.box_stats,
        "correlation_matrix": stages.correlations,
        "top_categories": lambda: _top_categories(dataset, TOP_CATEGORIES),
        "monthly_activity_growth": stages.monthly_growth,
    }
    *_, monthly_df = run_concurrently(
        spark, lambda name: output.write_table(name, builders[name]()), builders
    )
    measures = {
        (name,): col(name)
        for name in ("total_quantity", "active_stores", "active_items")
    }
    return distributions.describe_samples(
        monthly_df, ["measure"], measures
    ).withColumnRenamed("value_count", "months")


class _OutlierStages:
    """Sales statistics before ('all') and after ('trimmed') filtering quantity to its 1st to 99th percentile."""

    def __init__(self, history_df: DataFrame):
        self.history = history_df
        self.conditions = {
            "all": lit(True),
            "trimmed": within_percentiles(history_df, "quantity"),
        }
        self.quantities = {
            stage: when(condition, col("quantity"))
            for stage, condition in self.conditions.items()
        }

    def histogram(self, bins: int) -> DataFrame:
        samples = {(stage,): quantity for stage, quantity in self.quantities.items()}
        return distributions.histogram(self.history, ["stage"], samples, bins)

    def box_stats(self) -> DataFrame:
        samples = {
            (stage, channel): _value_for_channel(channel, quantity)
            for stage, quantity in self.quantities.items()
            for channel in CHANNELS
        }
        return distributions.box_stats(self.history, ["stage", "channel"], samples)

    def correlations(self) -> DataFrame:
        features_df = self.history.withColumns(date_parts())
        return correlation.correlation_matrix(
            features_df, (*MEASURE_COLUMNS, *DATE_PARTS), self.conditions
        )

    def monthly_growth(self) -> DataFrame:
        return profiling.with_growth(
            profiling.monthly_activity(self.history.filter(self.conditions["trimmed"]))
        )


def _value_for_channel(channel: str, value: Column) -> Column:
    return when(col("channel") == channel, value)


def _profile_tables(
    dataset: Dataset,
    tables: Sequence[str],
    profile_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    def profile_table(name: str) -> DataFrame:
        df = dataset.table(
            schemas.TABLE_SCHEMAS.get(name, schemas.TableSchema(name, {}, ())),
            whole=True,
        )
        return profile_fn(df.drop(schemas.INDEX_COLUMN)).select(
            lit(name).alias("table_name"), "*"
        )

    return reduce(
        DataFrame.unionByName, run_concurrently(dataset.spark, profile_table, tables)
    )


def _category_means(dataset: Dataset) -> DataFrame:
    totals_df = dimensions.aggregate_by_category(
        dataset.history, dataset.catalog, dataset.stores
    )
    return totals_df.select("dimension", "category", "mean_quantity").dropna()


def _top_categories(dataset: Dataset, count: int) -> DataFrame:
    ranked_df = top_per_group(
        _category_means(dataset),
        ["dimension"],
        [desc("mean_quantity"), "category"],
        count,
    )
    return ranked_df.select("dimension", "rank", "category", "mean_quantity")
