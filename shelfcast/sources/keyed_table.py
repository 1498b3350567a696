"""A merge-on-read Parquet table that supports upserts."""

from collections import defaultdict
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by
from pyspark.sql.types import IntegerType, StructField, StructType

from shelfcast.operators.joins import split_by_bloom_filter
from shelfcast.sources.files import glob_paths, write_text
from shelfcast.sources.versions import (
    publish,
    list_published_versions,
    parse_version_number,
)

_VERSION_COLUMN = "_version"
_PARTITION_COLUMN = "part"
_SNAPSHOT = "_SNAPSHOT"


class KeyedTable:
    """Merge-on-read table: each upsert publishes only its own rows, and reads return the latest row per key.

    Upserts are therefore idempotent, with a cost proportional to the changed rows. Rows are partitioned
    by ``part``, an expression derived from their keys, such as the month. A partition with more than
    ``max_changes`` versions is compacted into a snapshot, and readers skip its earlier versions.
    Compaction does not read or write any other partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType,
        keys: Sequence[str],
        part: Column | None = None,
        max_changes: int = 50,
    ):
        self.spark = spark
        self.location = location
        self.schema = schema
        self.keys = keys
        self.part = lit("all") if part is None else part.cast("string")
        self.max_changes = max_changes

    def upsert(self, df: DataFrame) -> None:
        """Atomically insert or replace rows. ``df`` must have at most one row per key."""
        with publish(self.spark, self.location) as version_dir:
            self._write(df, version_dir)
        if partitions_to_compact := [
            part
            for part, paths in self._live_folders().items()
            if len(paths) > self.max_changes
        ]:
            with publish(self.spark, self.location) as version_dir:
                self._write(self.read(partitions_to_compact), version_dir)
                write_text(self.spark, f"{version_dir}/{_SNAPSHOT}")

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Return the latest row per key in ``partitions`` (default: all), shuffling only rows that may have changed."""
        partition_paths = [
            paths
            for part, paths in self._live_folders().items()
            if partitions is None or part in partitions
        ]
        single_version_df = self._scan(
            [paths[0] for paths in partition_paths if len(paths) == 1]
        ).select(*self.schema.names)
        if multi_version_paths := [
            paths for paths in partition_paths if len(paths) > 1
        ]:
            updates_df = self._scan(
                [path for paths in multi_version_paths for path in paths[1:]]
            )
            maybe_updated_df, unchanged_df = split_by_bloom_filter(
                self._scan([paths[0] for paths in multi_version_paths]),
                updates_df,
                self.keys,
            )
            latest_values = [
                max_by(name, _VERSION_COLUMN).alias(name)
                for name in self.schema.names
                if name not in self.keys
            ]
            merged_df = (
                maybe_updated_df.unionByName(updates_df)
                .groupBy(*self.keys)
                .agg(*latest_values)
            )
            return single_version_df.unionByName(
                unchanged_df.drop(_VERSION_COLUMN)
            ).unionByName(merged_df)
        return single_version_df

    def parts(self) -> set[str]:
        """Return the non-empty partitions."""
        return set(self._live_folders())

    def parts_of(self, df: DataFrame) -> set[str]:
        """Return the partitions that the rows of ``df`` belong to. ``df`` must have the table's key columns."""
        return {part for [part] in df.select(self.part).distinct().collect()}

    def is_new(self) -> bool:
        """Return whether the table has no published versions yet."""
        return not list_published_versions(self.spark, self.location)

    def _write(self, df: DataFrame, version_dir: str) -> None:
        versioned_df = df.withColumns(
            {
                _VERSION_COLUMN: lit(parse_version_number(version_dir)),
                _PARTITION_COLUMN: self.part,
            }
        )
        versioned_df.write.partitionBy(_PARTITION_COLUMN).parquet(
            version_dir, compression="zstd"
        )

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        versioned_schema = StructType(
            [*self.schema, StructField(_VERSION_COLUMN, IntegerType())]
        )
        return self.spark.read.schema(versioned_schema).parquet(*paths)

    def _live_folders(self) -> dict[str, list[str]]:
        """Map each partition to its published directories, starting from its latest snapshot."""
        published_versions = set(list_published_versions(self.spark, self.location))
        snapshot_markers = set(glob_paths(self.spark, f"{self.location}/*/{_SNAPSHOT}"))
        live_paths = defaultdict(list)
        for path in glob_paths(self.spark, f"{self.location}/*/{_PARTITION_COLUMN}=*"):
            version_dir, _, part = path.rpartition(f"/{_PARTITION_COLUMN}=")
            if version_dir in published_versions:
                live_paths[part] = (
                    [path]
                    if f"{version_dir}/{_SNAPSHOT}" in snapshot_markers
                    else [*live_paths[part], path]
                )
        return live_paths
