"""Jobs that build and validate feature tables for the models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, try_divide

from shelfcast.conventions import (
    DAILY_KEYS,
    LINE_KEYS,
    PRODUCT_HIERARCHY,
    SERIES_KEYS,
    STORE_COLUMNS,
)
from shelfcast.functions.dates import DATE_PARTS, date_parts, is_weekend, season
from shelfcast.functions.numbers import row_count
from shelfcast.models.features import BASIC_FEATURES
from shelfcast.operators import cleaning, dimensions, enrichment, series, splits
from shelfcast.operators.correlation import find_redundant_features
from shelfcast.operators.joins import lookup_join
from shelfcast.operators.one_hot import encode_one_hot, fit_vocabulary
from shelfcast.operators.rollups import (
    aggregate_daily_quantities,
    daily_rollup,
    drop_null_keys,
    sum_quantity_by_key,
)
from shelfcast.operators.series import RECENT_SALES_COLUMNS, SERIES_STAT_COLUMNS
from shelfcast.sources.dataset import Dataset
from shelfcast.sources.outputs import JobOutput
from shelfcast.sources.workspace import materialize


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add date parts and weekend, season and holiday features to daily sales."""
    dataset = Dataset(spark, data_dir)
    calendar_cols = {
        **date_parts(),
        "is_weekend": is_weekend("date"),
        "season": season("date"),
    }
    return enrichment.with_holidays(
        aggregate_daily_quantities(dataset.history).withColumns(calendar_cols),
        dataset.holidays,
    )


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add quantity lags of 1, 7 and 30 calendar days to each series' daily sales."""
    return series.with_lags(
        aggregate_daily_quantities(Dataset(spark, data_dir).history)
    )


def rolling_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add rolling mean quantities over the preceding 7 and 30 days to each series' daily sales."""
    return series.with_rolling_means(
        aggregate_daily_quantities(Dataset(spark, data_dir).history)
    )


def promotion_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag daily sales made during a promotion, and add the best promotional price."""
    dataset = Dataset(spark, data_dir)
    return enrichment.with_promotions(
        aggregate_daily_quantities(dataset.history), dataset.discounts
    )


def date_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the date ranges with no sales between each series' first and last sale."""
    return series.date_gaps(Dataset(spark, data_dir).history)


def series_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the quantity and price of individual sales for every item and store."""
    return series.series_stats(Dataset(spark, data_dir).history).select(
        *SERIES_KEYS, *SERIES_STAT_COLUMNS
    )


def history_series_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add series statistics to each sale, imputing nulls with the mean over sales (0 for standard deviations)."""
    history_df = Dataset(spark, data_dir).history
    stats_df = materialize(series.series_stats(history_df))
    return series.with_series_stats(
        history_df, stats_df, series.compute_default_stats(stats_df)
    ).select(*LINE_KEYS, *SERIES_STAT_COLUMNS)


def request_series_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add series statistics to each request, imputing nulls with the mean over requests (0 for standard deviations)."""
    dataset = Dataset(spark, data_dir)
    request_counts_df = dataset.requests.groupBy(*SERIES_KEYS).agg(
        row_count().alias("requests")
    )
    stats_df = materialize(
        series.series_stats(dataset.history).join(request_counts_df, list(SERIES_KEYS))
    )
    defaults = series.compute_default_stats(stats_df, weight="requests")
    return series.with_series_stats(dataset.requests, stats_df, defaults).select(
        "row_id", *SERIES_STAT_COLUMNS
    )


def size_and_price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket each sale by price quartile and by its store's floor area quartile."""
    dataset = Dataset(spark, data_dir)
    size_bands_df = cleaning.with_quartile_bucket(
        dataset.stores, "area", "size_band"
    ).select("store_id", "size_band")
    price_bands_df = cleaning.with_quartile_bucket(
        dataset.history, "price_base", "price_band"
    )
    return lookup_join(price_bands_df, size_bands_df, ["store_id"]).select(
        *LINE_KEYS, "price_band", "size_band"
    )


def item_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's mean quantity per sale and its share of the total quantity sold."""
    history_df = Dataset(spark, data_dir).history
    item_totals_df = materialize(
        sum_quantity_by_key(
            history_df, "item_id", avg("quantity").alias("mean_quantity")
        )
    )
    quantity_share = try_divide(
        "total_quantity", item_totals_df.select(F.sum("total_quantity")).scalar()
    )
    return item_totals_df.select(
        "item_id", "mean_quantity", "total_quantity", quantity_share.alias("popularity")
    )


def level_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by store, by department, by class and by month."""
    dataset = Dataset(spark, data_dir)
    totals_df = dimensions.aggregate_by_level(dataset.history, dataset.catalog)
    return totals_df.withColumnsRenamed({"dimension": "level", "category": "group_key"})


def category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode the channels, departments, classes, store formats and cities that have sales."""
    dataset = Dataset(spark, data_dir)
    encoded_df = dimensions.with_category_codes(
        dimensions.aggregate_by_category(
            dataset.history, dataset.catalog, dataset.stores
        )
    )
    return encoded_df.select(
        col("dimension").alias("column_name"), "category", "code", "row_count"
    )


def one_hot_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a one-hot vocabulary on the sales history, and return the active indicators for each request."""
    dataset = Dataset(spark, data_dir)
    vocabulary = fit_vocabulary(
        drop_null_keys(dataset.history).withColumns(date_parts()),
        BASIC_FEATURES.categories,
        BASIC_FEATURES.numbers,
    )
    requests_df = enrichment.parse_request_dates(dataset.requests).withColumns(
        date_parts()
    )
    return encode_one_hot(requests_df, "row_id", BASIC_FEATURES.categories, vocabulary)


def scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply z-score and min-max scaling to each sale's quantity and price, and validate the result."""
    columns = {"quantity": "quantity", "price": "price_base"}
    scaled_df = cleaning.with_scaled_columns(Dataset(spark, data_dir).history, columns)
    cleaning.validate_scaled_columns(scaled_df, list(columns))
    return scaled_df.select(
        *LINE_KEYS, "quantity_z", "price_z", "quantity_unit", "price_unit"
    )


def redundant_features(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.9
) -> DataFrame:
    """Correlate each daily feature with quantity, and flag those highly correlated with an earlier feature."""
    daily_df = series.with_recent_sales(
        daily_rollup(Dataset(spark, data_dir).history)
    ).withColumns(date_parts())
    return find_redundant_features(
        daily_df,
        ("price_base", *DATE_PARTS, *RECENT_SALES_COLUMNS),
        "quantity",
        threshold,
    )


def feature_matrix(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the training table: daily sales with calendar, lag, product, store and promotion features.

    The last month is held out for validation. An existing table is overwritten only if the new table's
    keys are unique and its training dates all precede its validation dates.
    """
    dataset = Dataset(spark, data_dir)
    features_df = series.with_recent_sales(
        enrichment.with_promotions(daily_rollup(dataset.history), dataset.discounts)
    )
    features_df = enrichment.with_all_dimensions(
        features_df, dataset.catalog, dataset.stores, dataset.holidays
    )
    calendar_cols = ("month", "day_of_week", "is_holiday", "is_promoted")
    dimension_cols = (*PRODUCT_HIERARCHY, *STORE_COLUMNS)
    features_df = features_df.select(
        *DAILY_KEYS,
        "quantity",
        "price_base",
        *calendar_cols,
        *RECENT_SALES_COLUMNS,
        *dimension_cols
    )
    matrix_df = splits.split_by_time(
        features_df, splits.get_latest_month(dataset.history)
    )

    def validate_output(staged_df: DataFrame) -> None:
        splits.check_unique_keys(staged_df, DAILY_KEYS)
        splits.check_temporal_order(staged_df)

    return JobOutput(spark, output_dir).write_table(
        "feature_matrix", matrix_df, validate_output
    )
