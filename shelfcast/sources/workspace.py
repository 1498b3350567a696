"""Shared scratch storage and materialization of intermediate tables."""

import tempfile
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.sources.files import resolve_hadoop_path


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shelfcast-"))
    return sc.getCheckpointDir()


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a new unique path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/shelfcast/{prefix}-{uuid.uuid4().hex}"


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a scratch directory under the shared directory that is deleted when the application exits."""
    scratch_dir = new_shared_path(spark, "scratch")
    filesystem, hadoop_path = resolve_hadoop_path(spark, scratch_dir)
    filesystem.mkdirs(hadoop_path)
    filesystem.deleteOnExit(hadoop_path)
    return scratch_dir


def materialize(rows: DataFrame, **options: object) -> DataFrame:
    """Write ``rows`` to a scratch directory and read them back. ``options`` are passed to the Parquet writer.

    Unlike caching, this survives executor loss, truncates the lineage and gives the planner accurate
    size statistics.
    """
    spark = rows.sparkSession
    output_dir = f"{create_scratch_dir(spark)}/rows"
    rows.write.options(**options).parquet(output_dir, compression="zstd")
    return spark.read.schema(rows.schema).parquet(output_dir)


@contextmanager
def held_briefly(rows: DataFrame, spark: SparkSession) -> Iterator[DataFrame]:
    """Like ``materialize``, but read the data back with the given session and delete it when the block exits."""
    temp_dir = new_shared_path(spark, "batch")
    try:
        rows.write.parquet(temp_dir)
        yield spark.read.schema(rows.schema).parquet(temp_dir)
    finally:
        filesystem, hadoop_path = resolve_hadoop_path(spark, temp_dir)
        filesystem.delete(hadoop_path, True)


def create_small_df(
    spark: SparkSession, records: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local records, using Arrow to avoid starting Python workers."""
    spark_schema = StructType.fromDDL(schema)
    rows = [dict(zip(spark_schema.names, record, strict=True)) for record in records]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(spark_schema)), spark_schema
    )
