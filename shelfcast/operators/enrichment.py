"""Enrich sales and requests with calendar, product, store and promotion columns.

None of these functions drops or duplicates rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit

from shelfcast.conventions import (
    DAILY_KEYS,
    PRODUCT_COLUMNS,
    PRODUCT_HIERARCHY,
    STORE_COLUMNS,
    UNKNOWN,
)
from shelfcast.functions.dates import date_parts, parse_dmy_date
from shelfcast.operators.joins import flag_matches, lookup_join


def parse_request_dates(requests_df: DataFrame) -> DataFrame:
    """Parse the day-first ``date`` strings into dates. Invalid strings become null."""
    return requests_df.withColumn("date", parse_dmy_date(col("date")))


def get_product_hierarchy(
    catalog_df: DataFrame, columns: Sequence[str] = PRODUCT_COLUMNS
) -> DataFrame:
    """Return the product hierarchy of each catalog item, with null names filled as 'Unknown'."""
    return catalog_df.select("item_id", *columns).fillna(UNKNOWN, list(columns))


def with_products(
    df: DataFrame, catalog_df: DataFrame, columns: Sequence[str] = PRODUCT_COLUMNS
) -> DataFrame:
    """Add product hierarchy columns. Items not in the catalog get nulls, to distinguish them from 'Unknown'."""
    return lookup_join(df, get_product_hierarchy(catalog_df, columns), ["item_id"])


def with_stores(df: DataFrame, stores_df: DataFrame) -> DataFrame:
    """Add the store's format and city, which are null for unmatched stores."""
    return lookup_join(df, stores_df.select("store_id", *STORE_COLUMNS), ["store_id"])


def enrich_with_dimensions(
    df: DataFrame, catalog_df: DataFrame, stores_df: DataFrame
) -> DataFrame:
    """Add date parts, product hierarchy columns and store attributes."""
    return with_stores(
        with_products(df.withColumns(date_parts()), catalog_df), stores_df
    )


def with_holidays(df: DataFrame, holidays_df: DataFrame) -> DataFrame:
    """Add ``is_holiday``."""
    return flag_matches(df, holidays_df, ["date"], "is_holiday")


def with_all_dimensions(
    df: DataFrame, catalog_df: DataFrame, stores_df: DataFrame, holidays_df: DataFrame
) -> DataFrame:
    """Add date parts, holidays, the full product hierarchy and store attributes. Null names become 'Unknown'."""
    enriched_df = with_stores(
        with_products(df, catalog_df, PRODUCT_HIERARCHY), stores_df
    )
    filled_df = enriched_df.fillna(UNKNOWN, [*PRODUCT_HIERARCHY, *STORE_COLUMNS])
    return with_holidays(filled_df.withColumns(date_parts()), holidays_df)


def with_promotions(daily_df: DataFrame, discounts_df: DataFrame) -> DataFrame:
    """Add ``is_promoted`` and the day's lowest ``promo_price`` to daily rows."""
    promotions_df = discounts_df.groupBy(*DAILY_KEYS).agg(
        lit(True).alias("is_promoted"), F.min("promo_price").alias("promo_price")
    )
    return daily_df.join(promotions_df, list(DAILY_KEYS), "left").withColumn(
        "is_promoted", isnotnull("is_promoted")
    )
