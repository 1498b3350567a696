"""Streaming sources: a landing directory, or stored tables replayed into one."""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, least, lit

from shelfcast.concurrency import run_concurrently
from shelfcast.functions.numbers import coalesce_zero
from shelfcast.reporting import collect_metrics
from shelfcast.sources.dataset import Dataset
from shelfcast.sources.files import exists, make_dirs, move
from shelfcast.sources.schemas import TableSchema
from shelfcast.sources.versions import latest_version, publish

MAX_FILES_PER_BATCH = 1000


class FileFeed:
    """File source that reads incoming Parquet files from a landing directory with one subdirectory per table.

    The stream stops after processing all available files unless ``follow`` is set.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        follow: bool = False,
        files_per_batch: int = MAX_FILES_PER_BATCH,
    ):
        self.spark = spark
        self.folder = folder
        self.follow = follow
        self.files_per_batch = files_per_batch

    def stream(self, schema: TableSchema) -> DataFrame:
        """Read a table as a streaming DataFrame with its declared schema."""
        reader = self.spark.readStream.options(
            maxFilesPerTrigger=self.files_per_batch, recursiveFileLookup=True
        )
        return schema.conform(
            reader.schema(schema.ddl).parquet(f"{self.folder}/{schema.name}")
        )

    def arrivals(self) -> Iterator[None]:
        """Yield each time the streaming query should be run."""
        yield


class ReplayFeed(FileFeed):
    """Backfill source that replays stored tables in a few deliveries, in arrival order.

    Arrival order is defined by each table's first column. The query runs to completion after each
    delivery. An interrupted backfill resumes where it stopped, and rerunning a completed one adds no data.
    """

    def __init__(
        self,
        dataset: Dataset,
        tables: Sequence[TableSchema],
        folder: str,
        num_deliveries: int = 3,
    ):
        super().__init__(dataset.spark, f"{folder}/landed")
        self.deliveries = num_deliveries
        staged_dirs = run_concurrently(
            self.spark,
            lambda table: self._cut(dataset, table, f"{folder}/waiting"),
            tables,
        )
        self._waiting = {
            table.name: staged_dir for table, staged_dir in zip(tables, staged_dirs)
        }

    def arrivals(self) -> Iterator[None]:
        for delivery in range(self.deliveries):
            for table_name, staged_dir in self._waiting.items():
                if exists(
                    self.spark, source_dir := f"{staged_dir}/delivery={delivery}"
                ):
                    move(
                        self.spark, source_dir, f"{self.folder}/{table_name}/{delivery}"
                    )
            yield

    def _cut(self, dataset: Dataset, table: TableSchema, folder: str) -> str:
        """Stage the table partitioned by delivery, unless an earlier run already did, and return its directory."""
        make_dirs(self.spark, f"{self.folder}/{table.name}")
        location = f"{folder}/{table.name}"
        if existing_dir := latest_version(self.spark, location):
            return existing_dir
        df = dataset.table(table)
        order_key = df[0].cast("double")
        min_key, max_key = collect_metrics(
            df,
            first=coalesce_zero(F.min(order_key)),
            last=coalesce_zero(F.max(order_key)),
        ).values()
        delivery = least(
            floor((order_key - min_key) / (max_key - min_key or 1) * self.deliveries),
            lit(self.deliveries - 1),
        )
        with publish(self.spark, location) as version_dir:
            df.withColumn("delivery", delivery).write.partitionBy("delivery").parquet(
                version_dir
            )
        return version_dir


def open_feed(
    dataset: Dataset,
    tables: Sequence[TableSchema],
    result_location: str,
    landing_dir: str | None,
    follow: bool,
) -> FileFeed:
    """Return a feed for ``landing_dir`` if given, otherwise a replay of the stored tables staged next to the result."""
    if landing_dir:
        return FileFeed(dataset.spark, landing_dir, follow)
    if follow:
        raise ValueError("Following a stream needs a landing folder.")
    return ReplayFeed(dataset, tables, f"{result_location}_replay")
