"""Price imputation: use the last logged price, falling back to medians of increasingly broad groups."""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    isnotnull,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    last,
    lit,
    struct,
    when,
)

from shelfcast.conventions import DAILY_KEYS, SERIES_KEYS
from shelfcast.functions.numbers import row_count
from shelfcast.functions.reshape import alias_columns, explode_records
from shelfcast.operators.enrichment import get_product_hierarchy, with_products
from shelfcast.operators.joins import lookup_join
from shelfcast.operators.quantiles import aggregate_with_median
from shelfcast.operators.rollups import drop_null_keys
from shelfcast.sources.files import read_text, write_text
from shelfcast.sources.workspace import materialize

# Grouping columns for each aggregation level.
LEVELS = {
    "item": ("item_id",),
    "dept_class": ("dept_name", "class_name"),
    "dept": ("dept_name",),
    "overall": (),
}
DEFAULT_FALLBACK_TIERS = ("item", "dept")

_GROUP_KEYS = ("level", "group_key", "sub_key")


def get_latest_prices(price_log_df: DataFrame) -> DataFrame:
    """Return each series' latest non-null ``price`` and its ``price_date``. Ties go to the highest price.

    The result does not depend on row order, so this also works on streams with late-arriving data.
    """
    valid_df = drop_null_keys(price_log_df).filter(isnotnull("price"))
    latest = F.max(struct(col("date").alias("price_date"), "price"))
    return (
        valid_df.groupBy(*SERIES_KEYS)
        .agg(latest.alias("latest"))
        .select(*SERIES_KEYS, "latest.*")
    )


def with_effective_prices(
    sales_df: DataFrame, price_log_df: DataFrame, discounts_df: DataFrame
) -> DataFrame:
    """Add the latest ``shelf_price`` as of each row's date, inclusive, and that day's lowest ``promo_price``.

    Same-day ties go to the highest shelf price. Sales, prices and discounts are unioned into one row per
    series and day and shelf prices are forward-filled, which avoids a range join against all earlier prices.
    """
    events_df = sales_df.select(*DAILY_KEYS, lit(True).alias("sold"))
    for source_df, price_col in (
        (price_log_df, "price"),
        (discounts_df, "promo_price"),
    ):
        events_df = events_df.unionByName(
            source_df.select(*DAILY_KEYS, price_col), allowMissingColumns=True
        )
    aggregates = alias_columns(
        {
            "sold": bool_or("sold"),
            "price": F.max("price"),
            "promo_price": F.min("promo_price"),
        }
    )
    latest_price = last("price", ignorenulls=True).over(
        Window.partitionBy(*SERIES_KEYS).orderBy("date")
    )
    timeline_df = (
        drop_null_keys(events_df)
        .groupBy(*DAILY_KEYS)
        .agg(*aggregates)
        .withColumn("shelf_price", latest_price)
    )
    return lookup_join(
        sales_df,
        timeline_df.filter("sold").select(*DAILY_KEYS, "shelf_price", "promo_price"),
        DAILY_KEYS,
    )


def price_medians(
    daily_df: DataFrame, catalog_df: DataFrame, levels: Sequence[str] = tuple(LEVELS)
) -> DataFrame:
    """Compute the exact ``median_price`` and the number of daily prices per group at each level.

    Prices rarely change, so pre-aggregating by item and price leaves few rows to join.
    """
    item_counts_df = (
        daily_df.filter(isnotnull("price_base"))
        .groupBy("item_id", "price_base")
        .agg(row_count().alias("days"))
    )
    counts_df = (
        _explode_by_level(item_counts_df, catalog_df, levels)
        .groupBy(*_GROUP_KEYS, "price_base")
        .agg(F.sum("days").alias("days"))
    )
    price_days = F.sum("days").alias("price_days")
    medians_df = aggregate_with_median(
        materialize(counts_df),
        _GROUP_KEYS,
        "price_base",
        "median_price",
        price_days,
        weight="days",
    )
    return medians_df.select(*_GROUP_KEYS, "median_price", "price_days")


def approx_price_medians(
    daily_df: DataFrame, catalog_df: DataFrame, sketch_size: int
) -> DataFrame:
    """Approximate ``price_medians`` by building one KLL sketch per item and merging them at each level.

    A ``sketch_size`` of 1000 gives a rank error of about 0.3%.
    """
    priced_df = daily_df.filter(isnotnull("price_base"))
    item_sketches_df = priced_df.groupBy("item_id").agg(
        kll_sketch_agg_double("price_base", sketch_size).alias("sketch")
    )
    merged_sketch = kll_merge_agg_double("sketch", sketch_size)
    return (
        _explode_by_level(item_sketches_df, catalog_df, tuple(LEVELS))
        .groupBy(*_GROUP_KEYS)
        .agg(
            kll_sketch_get_quantile_double(merged_sketch, lit(0.5)).alias(
                "median_price"
            ),
            kll_sketch_get_n_double(merged_sketch).alias("price_days"),
        )
    )


@dataclass(frozen=True)
class PriceBook:
    """Price lookups for imputing requests, in fallback order: by series, by item, then overall."""

    by_series: DataFrame
    by_item: DataFrame
    overall: float | None

    @classmethod
    def build(
        cls,
        daily_df: DataFrame,
        catalog_df: DataFrame,
        price_log_df: DataFrame,
        tiers: Sequence[str] = DEFAULT_FALLBACK_TIERS,
    ) -> "PriceBook":
        """Build the lookups. ``tiers`` are the ``LEVELS`` to try, in order, between the logged and overall price.

        Tiers are resolved once per item, so requests are never shuffled by department.
        """
        if not tiers or len(set(tiers) & (LEVELS.keys() - {"overall"})) < len(tiers):
            raise ValueError(
                f"Tiers must be one or more of 'item', 'dept_class' and 'dept', each once: {tiers}"
            )
        medians_df = materialize(
            price_medians(daily_df, catalog_df, (*tiers, "overall"))
        )
        items_df = get_product_hierarchy(catalog_df)
        for tier in tiers:
            key_cols = [
                col(group_key).alias(name)
                for group_key, name in zip(_GROUP_KEYS[1:], LEVELS[tier])
            ]
            prices_df = medians_df.filter(col("level") == tier).select(
                *key_cols, col("median_price").alias(tier)
            )
            items_df = (
                items_df.join(prices_df, "item_id", "full")
                if tier == "item"
                else lookup_join(items_df, prices_df, LEVELS[tier])
            )
        source_tier = coalesce(*(when(isnotnull(tier), tier) for tier in tiers))
        overall_row = medians_df.filter(col("level") == "overall").first()
        return cls(
            get_latest_prices(price_log_df).select(
                *SERIES_KEYS, col("price").alias("_logged")
            ),
            items_df.select(
                "item_id", coalesce(*tiers).alias("_median"), source_tier.alias("_tier")
            ),
            overall_row.median_price if overall_row else None,
        )

    def save(self, path: str) -> None:
        """Write the price book to a new directory."""
        self.by_series.write.parquet(f"{path}/by_series")
        self.by_item.write.parquet(f"{path}/by_item")
        write_text(
            self.by_item.sparkSession, f"{path}/overall.json", json.dumps(self.overall)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PriceBook":
        """Load a price book written by ``save``."""
        lookup_dfs = (
            spark.read.parquet(f"{path}/{name}") for name in ("by_series", "by_item")
        )
        return cls(*lookup_dfs, json.loads(read_text(spark, f"{path}/overall.json")))

    def impute(self, requests_df: DataFrame) -> DataFrame:
        """Add ``price`` and ``price_source`` ('last', a tier name, 'overall' or 'none')."""
        joined_df = lookup_join(
            lookup_join(requests_df, self.by_series, SERIES_KEYS),
            self.by_item,
            ["item_id"],
        )
        default_source = lit("none" if self.overall is None else "overall")
        return joined_df.select(
            *requests_df.columns,
            coalesce("_logged", "_median", lit(self.overall)).alias("price"),
            coalesce(when(isnotnull("_logged"), "last"), "_tier", default_source).alias(
                "price_source"
            ),
        )


def missing_counts_by_tier(
    tiers: Sequence[str] = DEFAULT_FALLBACK_TIERS,
) -> dict[str, Column]:
    """Return aggregates over imputed rows that count the prices still missing after each fallback source."""
    sources = ("last", *tiers, "overall")
    return {
        name: count_if(~col("price_source").isin(*sources[:num_tried]))
        for num_tried, name in enumerate(sources, 1)
    }


def _explode_by_level(
    df: DataFrame, catalog_df: DataFrame, levels: Sequence[str]
) -> DataFrame:
    """Explode each row into one row per level at which its item has a group. Unused keys are empty strings."""
    group_cols = explode_records(
        dict(zip(_GROUP_KEYS, (level, *map(col, LEVELS[level]), "", "")))
        for level in levels
    )
    value_cols = df.drop("item_id").columns
    return (
        with_products(df, catalog_df)
        .select(group_cols, *value_cols)
        .filter(isnotnull("group_key"))
    )
