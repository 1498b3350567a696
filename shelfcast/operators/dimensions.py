"""Sales aggregated independently by several dimensions in a single scan.

History is pre-aggregated before it is joined to the catalog and stores. This reduces a hot item
to a single row and avoids join skew.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, try_divide

from shelfcast.conventions import PRODUCT_COLUMNS, STORE_COLUMNS
from shelfcast.functions.dates import month_start, year_month
from shelfcast.functions.numbers import row_count, total
from shelfcast.functions.reshape import explode_records
from shelfcast.operators.enrichment import with_products, with_stores
from shelfcast.operators.ranking import with_position

CATEGORY_DIMENSIONS = ("channel", *PRODUCT_COLUMNS, *STORE_COLUMNS)


def aggregate_by_category(
    history_df: DataFrame, catalog_df: DataFrame, stores_df: DataFrame
) -> DataFrame:
    """Compute totals and means per ``dimension`` in ``CATEGORY_DIMENSIONS`` and non-null ``category``."""
    partials_df = _partial_aggregates(history_df, "channel", "store_id")
    enriched_df = with_stores(with_products(partials_df, catalog_df), stores_df)
    return _merge_partial_aggregates(
        enriched_df, {name: col(name) for name in CATEGORY_DIMENSIONS}
    )


def aggregate_by_level(history_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Compute totals and means per ``dimension`` ('store', 'dept', 'class', 'month') and non-null ``category``."""
    partials_df = _partial_aggregates(
        history_df.withColumn("month", month_start("date")), "store_id", "month"
    )
    levels = {
        "store": col("store_id").cast("string"),
        "dept": col("dept_name"),
        "class": col("class_name"),
        "month": year_month("month"),
    }
    return _merge_partial_aggregates(with_products(partials_df, catalog_df), levels)


def with_category_codes(totals_df: DataFrame) -> DataFrame:
    """Add ``code``, the zero-based index of each category within its dimension, in code point order."""
    indexed_df = with_position(totals_df, ["category"], "code", within=["dimension"])
    return indexed_df.withColumn("code", col("code").cast("int"))


def _partial_aggregates(history_df: DataFrame, *other_keys: str) -> DataFrame:
    """Pre-aggregate over two grouping sets, so each sale counts once by item and once by ``other_keys``."""
    return history_df.groupingSets(
        [["item_id"], list(other_keys)], "item_id", *other_keys
    ).agg(
        row_count().alias("row_count"),
        F.sum("quantity").alias("quantity_sum"),
        count("quantity").alias("quantities"),
        F.sum("price_base").alias("price_sum"),
        count("price_base").alias("prices"),
    )


def _merge_partial_aggregates(
    partials_df: DataFrame, dimensions: Mapping[str, Column]
) -> DataFrame:
    group_cols = explode_records(
        {"dimension": name, "category": value} for name, value in dimensions.items()
    )
    return (
        partials_df.select("*", group_cols)
        .filter(isnotnull("category"))
        .groupBy("dimension", "category")
        .agg(
            F.sum("row_count").alias("row_count"),
            total("quantity_sum").alias("total_quantity"),
            try_divide(F.sum("quantity_sum"), F.sum("quantities")).alias(
                "mean_quantity"
            ),
            try_divide(F.sum("price_sum"), F.sum("prices")).alias("mean_price"),
        )
    )
