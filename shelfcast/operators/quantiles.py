"""Exact quantiles that never collect a large group into a single task.

Spark's ``percentile`` holds all distinct values of a group in one task's memory. This module uses
iterative histogram refinement instead: values are counted in logarithmic bins, and the bin that
contains the target rank is split into finer bins until it holds a single distinct value. Only the
counts are shuffled. Quantities and prices have few decimals and usually converge in two passes.
"""

import math
from bisect import bisect_right
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from itertools import accumulate
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    floor,
    get,
    isnotnull,
    isnull,
    lit,
    log2,
    percentile,
    posexplode,
    shiftright,
    signum,
    sort_array,
    when,
)

from shelfcast.functions.numbers import row_count
from shelfcast.operators.joins import broadcast_if_small, lookup_join
from shelfcast.sources.workspace import materialize

QUARTILES = (0.25, 0.5, 0.75)

# Maximum number of distinct values that Spark's built-in median may hold in a single task.
MAX_GROUP_VALUES = 500_000

# Expected number of sampled values for a group of that size when sampling to detect large groups.
_EXPECTED_SAMPLE_HITS = 100

# Bins per power of two in successive passes. Each pass splits a bin into at most 4096 sub-bins,
# and the last pass groups by exact value.
_RESOLUTIONS = (2**6, 2**18, 2**30, 2**42, None)


class OrderStatistics(NamedTuple):
    """A column's non-null count and its values at selected positions in sorted order."""

    size: int
    at: dict[int, float]


class _Bin(NamedTuple):
    """A histogram bin: the column at index ``slot`` has ``rows`` values from ``low`` to ``high``."""

    slot: int
    low: float
    high: float
    rows: int


@dataclass
class _RankSearch:
    """Search state: the value at ``position`` is in [``low``, ``high``]; ``below`` counts values under ``low``."""

    slot: int
    position: int
    below: int = 0
    low: float = -math.inf
    high: float = math.inf

    def narrow(self, bins: Sequence[_Bin]) -> None:
        candidates = [
            bin_
            for bin_ in bins
            if bin_.slot == self.slot and self.low <= bin_.low <= self.high
        ]
        offsets = list(
            accumulate((bin_.rows for bin_ in candidates), initial=self.below)
        )
        index = bisect_right(offsets, self.position) - 1
        self.below, self.low, self.high = (
            offsets[index],
            candidates[index].low,
            candidates[index].high,
        )


def order_statistics[Name](
    df: DataFrame,
    columns: Mapping[Name, Column],
    positions_fn: Callable[[int], Iterable[int]],
) -> dict[Name, OrderStatistics]:
    """Find the values at the zero-based positions ``positions_fn(n)`` among each column's n sorted values.

    All columns are processed in the same passes over the data.
    """
    value_array = array(*(column.cast("double") for column in columns.values()))
    values_df = df.select(posexplode(value_array).alias("slot", "value")).dropna()
    slot, value = col("slot"), col("value")

    bins = _build_histogram(values_df, _RESOLUTIONS[0])
    sizes = [
        sum(bin_.rows for bin_ in bins if bin_.slot == index)
        for index in range(len(columns))
    ]
    searches = [
        _RankSearch(index, position)
        for index, size in enumerate(sizes)
        if size
        for position in positions_fn(size)
    ]
    pending = _narrow_searches(searches, bins)
    for resolution in _RESOLUTIONS[1:]:
        if not pending:
            break
        ranges = sorted({(search.slot, search.low, search.high) for search in pending})
        in_range = reduce(
            or_,
            ((slot == index) & value.between(low, high) for index, low, high in ranges),
        )
        pending = _narrow_searches(
            pending, _build_histogram(values_df.filter(in_range), resolution)
        )

    return {
        name: OrderStatistics(
            sizes[index],
            {
                search.position: search.low
                for search in searches
                if search.slot == index
            },
        )
        for index, name in enumerate(columns)
    }


def exact_quantiles[Name](
    df: DataFrame, columns: Mapping[Name, Column], probabilities: Sequence[float]
) -> dict[Name, list[float | None]]:
    """Compute each column's quantiles by linear interpolation at position p(n-1), or None if it has no values."""

    def fractional_positions(size: int) -> list[Fraction]:
        return [
            Fraction(str(probability)) * (size - 1) for probability in probabilities
        ]

    def adjacent_positions(size: int) -> set[int]:
        return {
            round_fn(position)
            for position in fractional_positions(size)
            for round_fn in (math.floor, math.ceil)
        }

    def interpolate(stats: OrderStatistics, position: Fraction) -> float | None:
        if not stats.size:
            return None
        lower = stats.at[math.floor(position)]
        upper = stats.at[math.ceil(position)]
        return lower + (upper - lower) * float(position % 1)

    if not all(0 <= probability <= 1 for probability in probabilities):
        raise ValueError(f"Quantiles lie between 0 and 1: {list(probabilities)}")
    return {
        name: [
            interpolate(stats, position)
            for position in fractional_positions(stats.size)
        ]
        for name, stats in order_statistics(df, columns, adjacent_positions).items()
    }


def aggregate_with_median(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    *aggregates: Column,
    weight: str | None = None,
    max_group_values: int = MAX_GROUP_VALUES,
    mostly_tiny: bool = False,
) -> DataFrame:
    """Group by non-null keys and compute ``aggregates`` plus the exact median of ``value_col`` as ``output_col``.

    ``weight`` names a column of frequency weights.

    Spark's median pre-aggregates equal values before the shuffle, so it is used for small groups and
    for hot keys with low cardinality. For other large groups, the median is derived from distributed
    value counts. Sampling only selects the strategy for each group; both strategies use all of the
    group's rows and return the same result.

    Spark's median has a high per-group overhead. If ``mostly_tiny`` is set and there is no ``weight``, values
    are collected into a sorted array instead, and group size is measured by total rather than distinct values.
    """
    df = df.dropna(subset=list(keys))
    frequency = col(weight) if weight else lit(1)
    values_df = df.select(
        *keys, col(value_col).alias("_value"), frequency.alias("_rows")
    )
    use_array_median = mostly_tiny and not weight

    def median(column: Column) -> Column:
        return (
            _array_median(column)
            if use_array_median
            else percentile(column, 0.5, frequency)
        )

    large_groups_df = _find_large_groups(
        values_df, keys, max_group_values, use_array_median
    )
    if large_groups_df.isEmpty():
        return df.groupBy(*keys).agg(
            *aggregates, median(col(value_col)).alias(output_col)
        )

    large_groups_df = materialize(large_groups_df)
    num_large_groups = large_groups_df.count()
    large_group_values_df = values_df.join(
        broadcast_if_small(large_groups_df, num_large_groups), list(keys), "left_semi"
    ).filter(isnotnull("_value"))
    value_counts_df = materialize(
        large_group_values_df.groupBy(*keys, "_value").agg(
            F.sum("_rows").alias("_rows")
        )
    )
    if value_counts_df.count() > max_group_values:
        medians_df = _histogram_medians(value_counts_df, keys)
    else:
        medians_df = value_counts_df.groupBy(*keys).agg(
            percentile("_value", 0.5, col("_rows")).alias("_median")
        )
    small_group_median = median(when(isnull("_median"), col(value_col)))
    joined_df = lookup_join(df, broadcast_if_small(medians_df, num_large_groups), keys)
    return joined_df.groupBy(*keys).agg(
        *aggregates, coalesce(F.max("_median"), small_group_median).alias(output_col)
    )


def _array_median(value: Column) -> Column:
    """Return an aggregate that averages the two middle values of a sorted array, or null if it is empty."""
    values = collect_list(value.cast("double"))
    lower, upper = (
        get(sort_array(values), shiftright(F.size(values) - offset, 1))
        for offset in (1, 0)
    )
    return 0.5 * lower + 0.5 * upper


def _find_large_groups(
    values_df: DataFrame,
    keys: Sequence[str],
    max_group_values: int,
    count_duplicates: bool,
) -> DataFrame:
    """Return the groups that may exceed ``max_group_values``, with a wide margin for sampling error."""
    fraction = min(1.0, _EXPECTED_SAMPLE_HITS / max_group_values)
    value_count = (
        count("_value")
        if count_duplicates
        else approx_count_distinct("_value", rsd=0.15)
    )
    sampled_counts_df = (
        values_df.sample(fraction, seed=0)
        .groupBy(*keys)
        .agg(value_count.alias("_values"))
    )
    return sampled_counts_df.filter(col("_values") > fraction * max_group_values / 2)


def _histogram_medians(value_counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute medians by running the ``order_statistics`` search for both middle values of all groups at once.

    Each search is a row whose target is the value at ``_offset`` among those from ``_low`` to ``_high``.
    """
    bin_aggregates = (
        F.sum("_rows").alias("_rows"),
        F.min("_value").alias("_low"),
        F.max("_value").alias("_high"),
    )
    middle_offsets = posexplode(expr("array((_rows - 1) DIV 2, _rows DIV 2)")).alias(
        "_side", "_offset"
    )
    searches_df = materialize(
        value_counts_df.groupBy(*keys)
        .agg(*bin_aggregates)
        .select(*keys, "_low", "_high", middle_offsets)
    )

    preceding_count = F.sum("_rows").over(
        Window.partitionBy(*keys, "_side").orderBy("_low")
    ) - col("_rows")
    for resolution in _RESOLUTIONS:
        in_range_df = lookup_join(value_counts_df, searches_df, keys).filter(
            "_value BETWEEN _low AND _high"
        )
        bins_df = in_range_df.groupBy(
            *keys, "_side", "_offset", *_bin_keys("_value", resolution)
        ).agg(*bin_aggregates)
        target_bins_df = bins_df.withColumn(
            "_offset", col("_offset") - preceding_count
        ).filter("_offset >= 0 AND _offset < _rows")
        searches_df = materialize(target_bins_df.select(*searches_df.columns))
        if searches_df.filter("_low < _high").isEmpty():
            break
    return searches_df.groupBy(*keys).agg(avg("_low").alias("_median"))


def _bin_keys(value_col: str, resolution: int | None) -> list[Column]:
    """Return grouping keys for logarithmic bins, or for exact values if ``resolution`` is None."""
    if resolution is None:
        return [col(value_col).alias("_step")]
    return [
        signum(value_col).alias("_sign"),
        floor(log2(F.abs(value_col)) * resolution).alias("_step"),
    ]


def _build_histogram(values_df: DataFrame, resolution: int | None) -> list[_Bin]:
    """Collect the non-empty bins in ascending order. The bin count is bounded by the resolution, not the data size."""
    bins_df = values_df.groupBy("slot", *_bin_keys("value", resolution)).agg(
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        row_count().alias("rows"),
    )
    return sorted(_Bin(*row) for row in bins_df.select(*_Bin._fields).collect())


def _narrow_searches(
    searches: Sequence[_RankSearch], bins: Sequence[_Bin]
) -> list[_RankSearch]:
    """Narrow each search to a single bin in place and return the searches that have not converged."""
    for search in searches:
        search.narrow(bins)
    return [search for search in searches if search.low < search.high]
