"""File utilities for any file system that Spark supports: local, HDFS or an object store."""

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at the location."""
    filesystem, path = resolve_hadoop_path(spark, location)
    return filesystem.exists(path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    filesystem, path = resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in filesystem.globStatus(path) or []
    )


def make_dirs(spark: SparkSession, location: str) -> None:
    """Create a directory and its parents if they do not exist."""
    filesystem, path = resolve_hadoop_path(spark, location)
    filesystem.mkdirs(path)


def write_text(spark: SparkSession, location: str, text: str = "") -> None:
    """Write a small text file, failing if it already exists."""
    filesystem, path = resolve_hadoop_path(spark, location)
    stream = filesystem.create(path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, location: str) -> str:
    """Return the contents of a small text file."""
    return spark.read.text(location, wholetext=True).first().value


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory, failing if the target already exists."""
    filesystem, path = resolve_hadoop_path(spark, target)
    if filesystem.exists(path) or not filesystem.rename(
        resolve_hadoop_path(spark, source)[1], path
    ):
        raise OSError(f"Could not move {source} to {target}")
