"""Aggregate individual sales into daily rows and totals.

Raw sales can be heavily skewed toward one series, but after aggregation each series has at most
one row per day. Window functions and per-series models are therefore applied to daily rows only.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, isnotnull

from shelfcast.conventions import DAILY_KEYS
from shelfcast.functions.numbers import total
from shelfcast.operators.quantiles import aggregate_with_median


def filter_date_range(df: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Keep rows dated from ``start_date`` to ``end_date``, inclusive."""
    return df.filter(col("date").between(start_date, end_date))


def filter_positive_quantity(daily_df: DataFrame) -> DataFrame:
    """Keep daily rows with a positive net quantity (sales minus returns)."""
    return daily_df.filter(col("quantity") > 0)


def drop_null_keys(df: DataFrame) -> DataFrame:
    """Drop rows with a null ``date``, ``store_id`` or ``item_id``."""
    return df.filter(isnotnull("date") & isnotnull("store_id") & isnotnull("item_id"))


def aggregate_daily_quantities(history_df: DataFrame, *aggregates: Column) -> DataFrame:
    """Sum ``quantity`` per series and day, along with any extra aggregates. Supports streaming input."""
    return (
        drop_null_keys(history_df)
        .groupBy(*DAILY_KEYS)
        .agg(total("quantity").alias("quantity"), *aggregates)
    )


def daily_rollup(history_df: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate like ``aggregate_daily_quantities``, adding the exact daily median price as ``price_base``."""
    quantity = total("quantity").alias("quantity")
    return aggregate_with_median(
        history_df,
        DAILY_KEYS,
        "price_base",
        "price_base",
        quantity,
        *aggregates,
        mostly_tiny=True
    )


def daily_rollup_mean(history_df: DataFrame) -> DataFrame:
    """Aggregate like ``aggregate_daily_quantities``, adding the unweighted daily mean price as ``price_base``."""
    return aggregate_daily_quantities(history_df, avg("price_base").alias("price_base"))


def sum_quantity_by_key(
    sales_df: DataFrame, key: str, *aggregates: Column
) -> DataFrame:
    """Compute ``total_quantity`` and any extra aggregates per non-null value of ``key``."""
    return (
        sales_df.filter(isnotnull(key))
        .groupBy(key)
        .agg(total("quantity").alias("total_quantity"), *aggregates)
    )
