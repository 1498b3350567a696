"""Daily sales table, maintained incrementally by merging in deliveries (batches) of sales."""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StructType

from shelfcast.conventions import DAILY_KEYS
from shelfcast.functions.dates import month_start, year_month
from shelfcast.functions.numbers import total
from shelfcast.operators.joins import semi_join, split_by_bloom_filter
from shelfcast.operators.quantiles import aggregate_with_median
from shelfcast.operators.rollups import drop_null_keys
from shelfcast.sources.files import exists, glob_paths, read_text, write_text
from shelfcast.sources.keyed_table import KeyedTable
from shelfcast.sources.versions import latest_version, publish, list_published_versions

_DAILY_SCHEMA = (
    "date date, store_id bigint, item_id string, quantity double, price_base double"
)
_LAST_LINES = "last_lines.json"
_MERGED = "_MERGED"


class DailySalesTable:
    """Daily quantities and exact median prices that always match a full rebuild from all deliveries.

    A median cannot be updated incrementally, so each delivery's sales are also staged as weighted rows,
    partitioned by month. A merge recomputes the affected days from the staged rows of their months.
    This makes merges idempotent, even when retried after a partial failure.
    """

    def __init__(self, spark: SparkSession, location: str, max_changes: int = 50):
        self.spark = spark
        self.location = location
        schema = StructType.fromDDL(
            f"{_DAILY_SCHEMA}, first_delivery int, last_delivery int"
        )
        self._days = KeyedTable(
            spark,
            f"{location}/days",
            schema,
            DAILY_KEYS,
            year_month("date"),
            max_changes,
        )

    def deliveries(self) -> int:
        """Return the number of deliveries recorded by ``catch_up``."""
        return len(self._receipts())

    def catch_up(self, history_df: DataFrame) -> None:
        """Merge the sales above each channel's ``line_id`` high-water mark as the next delivery.

        The high-water marks are recorded before merging, so an interrupted delivery is completed first,
        with the same rows. After the first delivery, no new one is created unless there are new lines.
        """
        self._finish_delivery(history_df)
        receipts = self._receipts()
        last_line_ids = self._last_lines(receipts)
        new_line_ids = dict(
            history_df.filter(_after(last_line_ids))
            .groupBy("channel")
            .agg(F.max("line_id"))
            .dropna()
            .collect()
        )
        if new_line_ids or not receipts:
            with publish(self.spark, f"{self.location}/receipts") as version_dir:
                write_text(
                    self.spark,
                    f"{version_dir}/{_LAST_LINES}",
                    json.dumps(last_line_ids | new_line_ids),
                )
            self._finish_delivery(history_df)

    def merge(self, sales_df: DataFrame, delivery: int) -> None:
        """Merge a delivery. Its number is the idempotency key: a repeated number adds no sales."""
        delivery_partitions = self._month_folders(
            self._keep_tallies(sales_df, delivery)
        )
        staged_deliveries = [
            self._month_folders(path)
            for path in list_published_versions(
                self.spark, f"{self.location}/tallies/*"
            )
        ]
        staged_df = self._read_tallies(
            [
                partitions[month]
                for partitions in staged_deliveries
                for month in delivery_partitions
                if month in partitions
            ]
        )
        if len(staged_deliveries) > 1:
            delivery_df = self._read_tallies(list(delivery_partitions.values()))
            staged_df = semi_join(
                split_by_bloom_filter(staged_df, delivery_df, DAILY_KEYS)[0],
                delivery_df,
                DAILY_KEYS,
            )
        agg_exprs = (
            total("quantity").alias("quantity"),
            F.min("delivery").alias("first_delivery"),
            F.max("delivery").alias("last_delivery"),
        )
        self._days.upsert(
            aggregate_with_median(
                staged_df,
                DAILY_KEYS,
                "price_base",
                "price_base",
                *agg_exprs,
                weight="sales",
            )
        )

    def read(self, delivery: int) -> DataFrame:
        """Return the daily rows, with ``action`` showing how each changed in or after the given delivery."""
        action = (
            when(col("first_delivery") >= delivery, "inserted")
            .when(col("last_delivery") >= delivery, "updated")
            .otherwise("kept")
        )
        return self._days.read().select(
            *DAILY_KEYS, "quantity", "price_base", action.alias("action")
        )

    def _receipts(self) -> list[str]:
        return list_published_versions(self.spark, f"{self.location}/receipts")

    def _last_lines(self, receipts: list[str]) -> dict[str, int]:
        return (
            json.loads(read_text(self.spark, f"{receipts[-1]}/{_LAST_LINES}"))
            if receipts
            else {}
        )

    def _finish_delivery(self, history_df: DataFrame) -> None:
        receipts = self._receipts()
        if receipts and not exists(self.spark, f"{receipts[-1]}/{_MERGED}"):
            in_delivery = _after(self._last_lines(receipts[:-1])) & ~_after(
                self._last_lines(receipts)
            )
            self.merge(history_df.filter(in_delivery), len(receipts) - 1)
            write_text(self.spark, f"{receipts[-1]}/{_MERGED}")

    def _keep_tallies(self, sales_df: DataFrame, delivery: int) -> str:
        location = f"{self.location}/tallies/{delivery}"
        if existing_dir := latest_version(self.spark, location):
            return existing_dir
        # Most days have one sale per price, so pre-aggregating here would cost a shuffle for little gain.
        extra_columns = {
            "sales": lit(1).cast("bigint"),
            "delivery": lit(delivery),
            "month": month_start("date"),
        }
        staged_df = (
            drop_null_keys(sales_df)
            .select(*DAILY_KEYS, "price_base", "quantity")
            .withColumns(extra_columns)
        )
        with publish(self.spark, location) as version_dir:
            staged_df.write.partitionBy("month").parquet(
                version_dir, compression="zstd"
            )
        return version_dir

    def _month_folders(self, version_dir: str) -> dict[str, str]:
        return {
            path.rpartition("=")[2]: path
            for path in glob_paths(self.spark, f"{version_dir}/month=*")
        }

    def _read_tallies(self, paths: list[str]) -> DataFrame:
        return self.spark.read.schema(
            f"{_DAILY_SCHEMA}, sales bigint, delivery int"
        ).parquet(*paths)


def _after(last_line_ids: dict[str, int]) -> Column:
    """Build a filter for sales above their channel's high-water mark, in a form that allows predicate pushdown."""
    predicate = lit(True)
    for channel, last_line_id in last_line_ids.items():
        predicate &= (col("channel") != channel) | (col("line_id") > last_line_id)
    return predicate
