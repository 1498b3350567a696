"""Jobs that combine, aggregate, clean and split the sales history."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_or, col, lit, when

from shelfcast.concurrency import run_concurrently
from shelfcast.conventions import (
    DAILY_KEYS,
    LINE_KEYS,
    PRODUCT_COLUMNS,
    SERIES_KEYS,
    UNKNOWN,
)
from shelfcast.functions.dates import date_parts
from shelfcast.functions.numbers import row_count
from shelfcast.models.per_series import requested_days
from shelfcast.operators import rollups, series, splits
from shelfcast.operators.cleaning import (
    impute_by_group,
    remove_iqr_outliers,
    within_percentiles,
)
from shelfcast.operators.enrichment import enrich_with_dimensions
from shelfcast.operators.joins import semi_join
from shelfcast.reporting import collect_metrics, log_metrics, observe_metrics
from shelfcast.sources.dataset import Dataset
from shelfcast.sources.outputs import JobOutput
from shelfcast.sources.workspace import materialize


def enriched_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both channels and enrich each sale with date parts, product names and store attributes."""
    dataset = Dataset(spark, data_dir)
    return enrich_with_dimensions(dataset.history, dataset.catalog, dataset.stores)


def daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate both channels to one row per day, store and item: total quantity, median and mean price."""
    daily_df = rollups.daily_rollup(
        Dataset(spark, data_dir).history, avg("price_base").alias("price_mean")
    )
    return daily_df.select(*DAILY_KEYS, "quantity", "price_base", "price_mean")


def requested_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positive daily quantities of the requested series, used to fit the seasonal models."""
    dataset = Dataset(spark, data_dir)
    daily_df = requested_days(dataset.history, dataset.requests)
    return daily_df.select(*SERIES_KEYS, "date", "quantity").withColumns(
        date_parts("month", "day_of_week")
    )


def series_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every item-store pair that has sales, with its history length and date range."""
    return series.series_inventory(Dataset(spark, data_dir).history)


def development_sample(
    spark: SparkSession,
    data_dir: str,
    *,
    size: int = 10_000,
    output_dir: str | None = None,
) -> DataFrame:
    """Sample the first ``size`` sales of each channel, along with the items and stores they reference.

    The four sampled tables are published, so ``output_dir`` can be used as another job's ``data_dir``.
    Returns the table name and key of every sampled row.
    """
    dataset = Dataset(spark, data_dir)
    output = JobOutput(spark, output_dir)

    def publish_tables(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
        return dict(
            zip(
                tables,
                run_concurrently(
                    spark, lambda name: output.write_table(name, tables[name]), tables
                ),
            )
        )

    channels = {"offline_sales": dataset.offline, "online_sales": dataset.online}
    samples = publish_tables(
        {
            name: sales_df.orderBy("line_id").limit(size)
            for name, sales_df in channels.items()
        }
    )
    sales_df = reduce(DataFrame.unionByName, samples.values())
    samples |= publish_tables(
        {
            "product_catalog": semi_join(dataset.catalog, sales_df, ["item_id"]),
            "stores": semi_join(dataset.stores, sales_df, ["store_id"]),
        }
    )
    key_dfs = (
        df.select(lit(name).alias("table_name"), df[0].cast("string").alias("row_key"))
        for name, df in samples.items()
    )
    return reduce(DataFrame.unionByName, key_dfs)


def first_series_history(
    spark: SparkSession,
    data_dir: str,
    *,
    count: int = 100,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the full history of the first ``count`` requested series and publish their requests, for a trial run."""
    dataset = Dataset(spark, data_dir)
    series_df = materialize(
        series.select_first_series(dataset.requests, count, order="row_id")
    )
    JobOutput(spark, output_dir).write_table(
        "trial_requests", semi_join(dataset.requests, series_df, SERIES_KEYS)
    )
    return dataset.history.join(series_df, list(SERIES_KEYS)).select(
        *LINE_KEYS, "series_rank", *SERIES_KEYS, "date", "quantity"
    )


def trim_quantity_percentiles(
    spark: SparkSession, data_dir: str, *, lower: float = 0.01, upper: float = 0.99
) -> DataFrame:
    """Keep the sales whose quantity lies between two exact percentiles of all quantities."""
    history_df = Dataset(spark, data_dir).history
    in_range = within_percentiles(history_df, "quantity", lower, upper)
    trimmed_quantity = when(in_range, col("quantity"))
    metrics = collect_metrics(
        history_df,
        before=row_count(),
        after=F.count(trimmed_quantity),
        smallest=F.min(trimmed_quantity),
        largest=F.max(trimmed_quantity),
    )
    log_metrics("trimmed rows", **metrics)
    return history_df.filter(in_range)


def trim_iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the sales whose quantity or price is an outlier by the interquartile range (IQR) rule."""
    return remove_iqr_outliers(
        Dataset(spark, data_dir).history, ["quantity", "price_base"]
    )


def catalog_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute catalog nulls: names with 'Unknown', numeric columns with the median of the closest product group."""
    catalog_df = Dataset(spark, data_dir).catalog.fillna(
        UNKNOWN, [*PRODUCT_COLUMNS, "subclass_name"]
    )
    return impute_by_group(
        catalog_df, ["weight_volume", "weight_netto", "fatness"], PRODUCT_COLUMNS
    )


def three_way_split(
    spark: SparkSession,
    data_dir: str,
    *,
    shares: Sequence[float] = (0.6, 0.2, 0.2),
    seed: int = 42,
) -> DataFrame:
    """Split the daily rows with positive sales into train, validation and test sets with a seeded random split."""
    return split_positive_days(
        rollups.daily_rollup(Dataset(spark, data_dir).history), seed, shares
    )


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out the last month of daily rows, and flag the series that appear in the train split."""
    daily_df = materialize(rollups.daily_rollup(Dataset(spark, data_dir).history))
    split_df = splits.split_by_time(daily_df, splits.get_latest_month(daily_df))
    splits.check_temporal_order(split_df)
    seen_in_train = bool_or(col("split") == splits.TRAIN).over(
        Window.partitionBy(*SERIES_KEYS)
    )
    return split_df.withColumn("seen_in_train", seen_in_train)


def split_positive_days(
    daily_df: DataFrame, seed: int, shares: Sequence[float] = (0.6, 0.2, 0.2)
) -> DataFrame:
    """Materialize a train/validation/test split of the positive daily rows, and log their count and date range."""
    split_df, observation = observe_metrics(
        splits.split_train_validation_test(
            rollups.filter_positive_quantity(daily_df), seed, shares
        ),
        rows=row_count(),
        first_date=F.min("date").cast("string"),
        last_date=F.max("date").cast("string"),
    )
    materialized_df = materialize(split_df)
    log_metrics("positive daily rows", **observation.get)
    return materialized_df
