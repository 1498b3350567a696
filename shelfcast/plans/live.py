"""Jobs that incrementally update output tables as sales, prices and API requests arrive.

A streaming job processes the available files in ``landing_dir/TABLE`` and stops, or keeps running if
``follow`` is set. A rerun with the same ``output_dir`` resumes from its checkpoint. Without a landing
directory it backfills instead, replaying the tables in ``data_dir`` in arrival order.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, try_divide
from pyspark.sql.types import StructType

from shelfcast.conventions import DAILY_KEYS, SERIES_KEYS
from shelfcast.functions.dates import year_month
from shelfcast.functions.numbers import row_count
from shelfcast.functions.reshape import alias_columns
from shelfcast.models.serving import Release
from shelfcast.operators.baselines import series_means
from shelfcast.operators.calls import calls_per_hour, distinct_calls
from shelfcast.operators.prices import get_latest_prices
from shelfcast.operators.rollups import aggregate_daily_quantities, filter_date_range
from shelfcast.plans.periods import BASELINE_START, HISTORY_END
from shelfcast.reporting import collect_metrics
from shelfcast.sources.dataset import Dataset, union_channels
from shelfcast.sources.keyed_table import KeyedTable
from shelfcast.sources.outputs import JobOutput
from shelfcast.sources.schemas import (
    API_REQUESTS,
    OFFLINE_SALES,
    ONLINE_SALES,
    PRICE_HISTORY,
)
from shelfcast.streaming.daily_table import DailySalesTable
from shelfcast.streaming.feed import FileFeed, open_feed
from shelfcast.streaming.sinks import accumulate_stream, append_stream, upsert_stream

_DAILY_SUMS_SCHEMA = (
    "date date, store_id bigint, item_id string, "
    "quantity double, price_sum double, price_count bigint, row_count bigint, batch bigint"
)


def stream_daily_rollup(
    spark: SparkSession,
    data_dir: str,
    *,
    landing_dir: str | None = None,
    output_dir: str | None = None,
    follow: bool = False,
) -> DataFrame:
    """Maintain daily quantity and mean price per store and item from the offline and online sales streams."""
    location = JobOutput(spark, output_dir).location("daily_sales")
    feed = open_feed(
        Dataset(spark, data_dir),
        [OFFLINE_SALES, ONLINE_SALES],
        location,
        landing_dir,
        follow,
    )
    table = KeyedTable(
        spark,
        location,
        StructType.fromDDL(_DAILY_SUMS_SCHEMA),
        DAILY_KEYS,
        year_month("date"),
    )
    agg_exprs = {
        "price_sum": F.sum("price_base"),
        "price_count": count("price_base"),
        "row_count": row_count(),
    }
    daily_df = accumulate_stream(
        _sales(feed),
        lambda batch_df: aggregate_daily_quantities(
            batch_df, *alias_columns(agg_exprs)
        ),
        table,
        feed,
    )
    return daily_df.select(
        *DAILY_KEYS,
        "quantity",
        try_divide("price_sum", "price_count").alias("price_mean"),
        "row_count",
    )


def stream_last_price(
    spark: SparkSession,
    data_dir: str,
    *,
    landing_dir: str | None = None,
    output_dir: str | None = None,
    follow: bool = False,
) -> DataFrame:
    """Upsert the latest price per series from price changes that may arrive out of order."""
    location = JobOutput(spark, output_dir).location("current_prices")
    feed = open_feed(
        Dataset(spark, data_dir), [PRICE_HISTORY], location, landing_dir, follow
    )
    latest_prices_df = get_latest_prices(feed.stream(PRICE_HISTORY))
    return upsert_stream(
        latest_prices_df,
        KeyedTable(spark, location, latest_prices_df.schema, SERIES_KEYS),
        feed,
    )


def stream_baseline_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = BASELINE_START,
    last_day: date = HISTORY_END,
    landing_dir: str | None = None,
    output_dir: str | None = None,
    follow: bool = False,
) -> DataFrame:
    """Maintain the mean baseline forecast for all requests; each micro-batch upserts only the affected series."""
    dataset = Dataset(spark, data_dir)
    location = JobOutput(spark, output_dir).location("live_forecast")
    feed = open_feed(
        dataset, [OFFLINE_SALES, ONLINE_SALES], location, landing_dir, follow
    )
    requests_df = dataset.requests.select("row_id", *SERIES_KEYS)
    initial_forecast_df = requests_df.select(
        "row_id", lit(0.0).alias("quantity"), lit(0).cast("bigint").alias("sale_rows")
    )
    table = KeyedTable(spark, location, initial_forecast_df.schema, ["row_id"])
    if table.is_new():
        table.upsert(initial_forecast_df)

    def get_affected_requests(updated_series_df: DataFrame) -> DataFrame:
        return requests_df.join(updated_series_df, list(SERIES_KEYS)).select(
            *initial_forecast_df.columns
        )

    return upsert_stream(
        series_means(filter_date_range(_sales(feed), first_day, last_day)),
        table,
        feed,
        get_affected_requests,
    )


def stream_request_monitor(
    spark: SparkSession,
    data_dir: str,
    *,
    landing_dir: str | None = None,
    output_dir: str | None = None,
    follow: bool = False,
) -> DataFrame:
    """Maintain hourly counts of accepted, rejected and failed scoring requests."""
    location = JobOutput(spark, output_dir).location("hourly_calls")
    feed = open_feed(
        Dataset(spark, data_dir), [API_REQUESTS], location, landing_dir, follow
    )
    hourly_counts_df = calls_per_hour(feed.stream(API_REQUESTS))
    return upsert_stream(
        hourly_counts_df,
        KeyedTable(spark, location, hourly_counts_df.schema, ["hour_start"]),
        feed,
    )


def api_stream_scoring(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str,
    landing_dir: str | None = None,
    output_dir: str | None = None,
    follow: bool = False,
) -> DataFrame:
    """Score JSON requests as they arrive, each exactly once. The model release is loaded at startup."""
    release = Release.load(spark, model_dir)
    location = JobOutput(spark, output_dir).location("streamed_replies")
    feed = open_feed(
        Dataset(spark, data_dir), [API_REQUESTS], location, landing_dir, follow
    )
    return append_stream(
        distinct_calls(feed.stream(API_REQUESTS)), location, feed, release.answer
    )


def daily_rollup_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    offline_cutoff: date = date(2024, 9, 1),
    online_cutoff: date = date(2024, 8, 1),
    output_dir: str | None = None,
) -> DataFrame:
    """Merge all sales received since the last run into the daily table, including late-arriving rows.

    The first run bootstraps the table from the rows that arrived before each channel's first row dated
    on or after its cutoff; later runs ignore the cutoffs. Each result row records whether the latest
    incremental load inserted it, updated it or left it unchanged, so a run with no new sales returns
    the same result as the previous run.
    """
    dataset = Dataset(spark, data_dir)
    table = DailySalesTable(spark, JobOutput(spark, output_dir).location("daily_table"))
    if not table.deliveries():
        table.catch_up(
            union_channels(
                _filter_before_cutoff(dataset.offline, offline_cutoff),
                _filter_before_cutoff(dataset.online, online_cutoff),
            )
        )
    table.catch_up(dataset.history)
    return table.read(delivery=max(table.deliveries() - 1, 1))


def _filter_before_cutoff(sales: DataFrame, cutoff: date) -> DataFrame:
    cutoff_line_id = collect_metrics(
        sales.filter(col("date") >= cutoff), line=F.min("line_id")
    )["line"]
    return (
        sales
        if cutoff_line_id is None
        else sales.filter(col("line_id") < cutoff_line_id)
    )


def _sales(feed: FileFeed) -> DataFrame:
    return union_channels(feed.stream(OFFLINE_SALES), feed.stream(ONLINE_SALES))
