"""Shared operator utilities for broadcast caching, memory release, group partitioning and temporary column names."""

import ctypes
import sys
from collections.abc import Callable
from itertools import count

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData, SparkSession

# Cap the task count because Spark tracks one shuffle block per pair of map and reduce tasks.
MAX_TASKS = 50_000


def broadcast_value(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a value for use with ``get_or_build_cached``.

    The value must be bounded in size and consist of built-in types and NumPy arrays.
    """
    return spark.sparkContext.broadcast({"value": value})


def get_or_build_cached[Built](
    broadcast: Broadcast, build_fn: Callable[..., Built]
) -> Built:
    """Return the result of applying ``build_fn`` to the broadcast value, building it on first access.

    Each Python worker caches the result for as long as it retains the broadcast.
    """
    cache = broadcast.value
    if "built" not in cache:
        cache["built"] = build_fn(cache["value"])
    return cache["built"]


def release_unused_memory() -> None:
    """Release freed memory to the operating system.

    Allocators would otherwise retain it while the worker is idle or running other stages.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def partition_by_group(df: DataFrame, group_col: str, num_groups: int) -> GroupedData:
    """Repartition and group by an integer column ranging from 0 to ``num_groups - 1``, with one group per task.

    If ``num_groups`` exceeds ``MAX_TASKS``, groups are distributed evenly across tasks, and each task holds one
    group in memory at a time.
    """
    return df.repartitionById(min(num_groups, MAX_TASKS), group_col).groupBy(group_col)


def unique_column_name(df: DataFrame, base_name: str = "working") -> str:
    """Return a temporary column name that is not a prefix of any existing column name, ignoring that column's case."""
    existing_columns = [name.lower() for name in df.columns]
    candidates = (f"_{index}_{base_name}" for index in count())
    return next(
        name
        for name in candidates
        if not any(column.startswith(name) for column in existing_columns)
    )
