"""Streaming sinks that write to durable tables.

Late data is always included, so no stream uses a watermark. Sums are accumulated in the target table and
need no streaming state. Other state is never evicted and is stored off-heap in RocksDB, unless the session
already configures a state store provider.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, isnull, lit
from pyspark.sql.streaming import DataStreamWriter

from shelfcast.operators.joins import split_by_bloom_filter
from shelfcast.reporting import log_metrics
from shelfcast.sources.keyed_table import KeyedTable
from shelfcast.sources.versions import publish, list_published_versions
from shelfcast.sources.workspace import held_briefly, is_local
from shelfcast.streaming.feed import FileFeed

BatchTransform = Callable[[DataFrame], DataFrame]
"""A transformation that joins one micro-batch to static tables.

A stateful stream runs without adaptive query execution and commits its state only if the batch is fully
consumed. Each batch is therefore materialized first and transformed in the caller's session, where joins
have size statistics and can split skewed keys.
"""

_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def upsert_stream(
    aggregated_df: DataFrame,
    table: KeyedTable,
    feed: FileFeed,
    transform: BatchTransform | None = None,
) -> DataFrame:
    """Upsert each micro-batch's updated groups, applying ``transform`` if given, and return the table.

    Spark replays uncommitted batches. A replayed batch emits the same totals rather than
    increments, so the upsert is idempotent.
    """

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        if transform is None:
            table.upsert(batch_df)
            return
        with held_briefly(batch_df, feed.spark) as materialized_df:
            table.upsert(transform(materialized_df))

    _run_stream(
        aggregated_df.writeStream.outputMode("update").foreachBatch(upsert_batch),
        table.location,
        feed,
    )
    return table.read()


def accumulate_stream(
    stream_df: DataFrame, aggregate: BatchTransform, table: KeyedTable, feed: FileFeed
) -> DataFrame:
    """Add each micro-batch's sums, computed by ``aggregate``, to the table's running totals and return the table.

    Only partitions affected by the batch are read; rows in new partitions are written as is. An extra ``batch``
    column stores the ID of the last batch applied to each row, so a replayed batch is not double-counted.
    """

    def accumulate_batch(batch_df: DataFrame, batch_id: int) -> None:
        with held_briefly(aggregate(batch_df), feed.spark) as increments_df:
            totals_df = increments_df
            if (existing_partitions := table.parts()) and (
                affected_partitions := existing_partitions
                & table.parts_of(increments_df)
            ):
                in_existing_partition = coalesce(
                    table.part.isin(*affected_partitions), lit(False)
                )
                late_df = increments_df.filter(in_existing_partition)
                existing_df, _ = split_by_bloom_filter(
                    table.read(affected_partitions), late_df, table.keys
                )
                sum_exprs = [
                    F.sum(name).alias(name)
                    for name in increments_df.columns
                    if name not in table.keys
                ]
                grouped = existing_df.unionByName(
                    late_df, allowMissingColumns=True
                ).groupBy(*table.keys)
                needs_update = bool_or(isnull("batch")) & ~F.max("batch").eqNullSafe(
                    batch_id
                )
                updated_df = (
                    grouped.agg(*sum_exprs, needs_update.alias("_due"))
                    .filter("_due")
                    .drop("_due")
                )
                totals_df = increments_df.filter(~in_existing_partition).unionByName(
                    updated_df
                )
            table.upsert(totals_df.withColumn("batch", lit(batch_id).cast("bigint")))

    _run_stream(
        stream_df.writeStream.foreachBatch(accumulate_batch), table.location, feed
    )
    return table.read().drop("batch")


def append_stream(
    stream_df: DataFrame, location: str, feed: FileFeed, transform: BatchTransform
) -> DataFrame:
    """Transform each micro-batch, append it to a Parquet table exactly once, and return the table.

    Each batch is committed under its batch ID, so a replay of an already committed batch is skipped.
    """
    spark = feed.spark

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        with held_briefly(batch_df, spark) as materialized_df:
            if not list_published_versions(spark, f"{location}/{batch_id}"):
                with publish(spark, f"{location}/{batch_id}") as version_dir:
                    transform(materialized_df).write.parquet(version_dir)

    _run_stream(stream_df.writeStream.foreachBatch(append_batch), location, feed)
    if batch_dirs := list_published_versions(spark, f"{location}/*"):
        return spark.read.parquet(*batch_dirs)
    return transform(spark.createDataFrame([], stream_df.schema))


def _run_stream(writer: DataStreamWriter, location: str, feed: FileFeed) -> None:
    """Run the query from its checkpoint each time the feed signals new data."""
    writer = writer.option("checkpointLocation", f"{location}_checkpoint")
    if not feed.follow:
        writer = writer.trigger(availableNow=True)
    for _ in feed.arrivals():
        with _override_state_store_conf(feed.spark):
            query = writer.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
        log_metrics(
            "stream stopped",
            batch_rows=[progress.numInputRows for progress in query.recentProgress],
            path=location,
        )


@contextmanager
def _override_state_store_conf(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply state store defaults. A query copies the session config, so they are only needed at start."""
    defaults = dict(_STATE_STORE_CONF)
    if is_local(spark):
        # State partitions are never coalesced, and a single machine gains nothing from Spark's default of 200.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
