"""Jobs that compute latest and fallback prices, impute request prices, and audit sale prices."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, when

from shelfcast.conventions import LINE_KEYS
from shelfcast.operators import prices
from shelfcast.operators.prices import DEFAULT_FALLBACK_TIERS, PriceBook
from shelfcast.operators.rollups import daily_rollup
from shelfcast.reporting import log_metrics, observe_metrics
from shelfcast.sources.dataset import Dataset
from shelfcast.sources.workspace import materialize

# Prices must match to within half a cent, and amounts to within a cent.
PRICE_TOLERANCE, AMOUNT_TOLERANCE = 0.005, 0.01
PRICE_STATUSES = ("match", "below", "above", "unknown")


def last_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest known price per item and store, breaking same-day ties by highest price."""
    return prices.get_latest_prices(Dataset(spark, data_dir).prices)


def price_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact median daily prices by item, by department and class, by department and overall."""
    dataset = Dataset(spark, data_dir)
    return prices.price_medians(daily_rollup(dataset.history), dataset.catalog)


def approx_price_medians(
    spark: SparkSession, data_dir: str, *, sketch_size: int = 1000
) -> DataFrame:
    """Approximate the median daily prices at all four levels using bounded-size quantile sketches."""
    dataset = Dataset(spark, data_dir)
    return prices.approx_price_medians(
        daily_rollup(dataset.history), dataset.catalog, sketch_size
    )


def request_price_imputation(
    spark: SparkSession,
    data_dir: str,
    *,
    tiers: Sequence[str] = DEFAULT_FALLBACK_TIERS,
    requests_csv: str | None = None,
) -> DataFrame:
    """Impute each request's price and record its source: the latest known price, falling back to group medians.

    ``tiers`` sets the fallback order of 'item', 'dept_class' and 'dept'; the overall median is the final fallback.
    """
    dataset = Dataset(spark, data_dir, requests_csv)
    price_book = PriceBook.build(
        daily_rollup(dataset.history), dataset.catalog, dataset.prices, tiers
    )
    priced_df = price_book.impute(dataset.requests).select(
        "row_id", "price", "price_source"
    )
    priced_df, observation = observe_metrics(
        priced_df, **prices.missing_counts_by_tier(tiers)
    )
    materialized_df = materialize(priced_df)
    log_metrics("prices missing after each tier", **observation.get)
    return materialized_df


def sales_price_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each sale's price against that day's effective price, and its amount against quantity times price.

    The effective price is the promotion price if any, otherwise the shelf price. ``price_status`` is 'match',
    'below' or 'above', or 'unknown' if either price is null; ``amount_matches`` is null if any input is null.
    """
    dataset = Dataset(spark, data_dir)
    price_diff = col("price_base") - coalesce("promo_price", "shelf_price")
    status = (
        when(F.abs(price_diff) < PRICE_TOLERANCE, "match")
        .when(price_diff < 0, "below")
        .when(price_diff > 0, "above")
    )
    amount_error = F.abs(col("sum_total") - col("quantity") * col("price_base"))
    audited_df = materialize(
        prices.with_effective_prices(
            dataset.history, dataset.prices, dataset.discounts
        ).select(
            *LINE_KEYS,
            "shelf_price",
            "promo_price",
            status.otherwise("unknown").alias("price_status"),
            (amount_error <= AMOUNT_TOLERANCE).alias("amount_matches"),
        )
    )
    status_counts = [
        count_if(col("price_status") == name).alias(name) for name in PRICE_STATUSES
    ]
    by_channel_df = audited_df.groupBy("channel").agg(
        *status_counts, count_if(~col("amount_matches")).alias("wrong_amount")
    )
    for metrics in (row.asDict() for row in sorted(by_channel_df.collect())):
        log_metrics(f"{metrics.pop('channel')} prices", **metrics)
    return audited_df
