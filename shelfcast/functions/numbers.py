"""Numeric expressions and aggregates that follow the library's null-handling conventions."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    lit,
    shiftrightunsigned,
    stddev_samp,
    when,
    xxhash64,
)

_RANDOM_BITS = 53


def coalesce_zero(value: Column | str) -> Column:
    """Replace nulls with 0."""
    return coalesce(value, lit(0))


def coalesce_false(flag: Column | str) -> Column:
    """Replace nulls with false."""
    return coalesce(flag, lit(False))


def clip_lower(value: Column, lower_bound: float) -> Column:
    """Clip values to a lower bound. Unlike ``greatest``, this preserves nulls."""
    return when(value < lower_bound, lit(lower_bound)).otherwise(value)


def total(value: Column | str) -> Column:
    """Return the sum of a group, or 0 if it has no non-null values."""
    return coalesce_zero(F.sum(value))


def row_count() -> Column:
    """Return the number of rows in a group."""
    return count(lit(1))


def sample_std(value: Column | str) -> Column:
    """Return a group's sample standard deviation: exactly 0 for equal values, null for fewer than two."""
    return when(F.min(value) < F.max(value), stddev_samp(value)).when(
        count(value) > 1, 0.0
    )


def deterministic_uniform(keys: Sequence[str], seed: int | str) -> Column:
    """Return a uniform value in [0, 1) that depends only on the seed and the key columns.

    Unlike ``rand``, it is stable across repartitioning and task retries.
    """
    return (
        shiftrightunsigned(xxhash64(lit(str(seed)), *keys), 64 - _RANDOM_BITS)
        / 2**_RANDOM_BITS
    )
