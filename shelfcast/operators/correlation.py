"""Pearson correlations with pairwise deletion of nulls."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    collect_list,
    covar_pop,
    getbit,
    greatest,
    isnotnull,
    least,
    lit,
    posexplode,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
)

from shelfcast.functions.numbers import coalesce_false, coalesce_zero, row_count


def correlation_matrix(
    df: DataFrame, columns: Sequence[str], stages: Mapping[str, Column] | None = None
) -> DataFrame:
    """Compute the ``correlation`` of every ordered pair (``column_a``, ``column_b``) per ``stage``.

    A stage is a named row filter; the default is a single stage, 'all'. The correlation is null
    if either column is constant over the rows where both are non-null.

    A single scan computes the moments per *pattern*: a bitmask of a row's non-null columns and
    matching stages. Each pair then pools the patterns in which both of its columns are non-null.
    """
    stages = stages or {"all": lit(True)}
    column_names = lit(list(columns))
    pairs_df = (
        _moments_by_pattern(df, columns, list(stages.values()))
        .select("*", posexplode(lit(list(stages))).alias("s", "stage"))
        .select("*", posexplode(column_names).alias("a", "column_a"))
        .select("*", posexplode(column_names).alias("b", "column_b"))
    )
    # Use a canonical order for each pair so that the matrix is exactly symmetric.
    x, y = least("a", "b"), greatest("a", "b")
    pair_keys = ("stage", "column_a", "column_b")
    weight = when(
        _has_bit(x) & _has_bit(y) & _has_bit(col("s") + len(columns)), col("rows")
    )

    def deviation_from_pooled_mean(index: Column) -> Column:
        pair_window = Window.partitionBy(*pair_keys)
        mean = col("mean")[index]
        return mean - F.sum(mean * col("weight")).over(pair_window) / F.sum(
            "weight"
        ).over(pair_window)

    def comoment(i: Column, j: Column, between_group_term: Column) -> Column:
        return F.sum(col("weight") * (col("covariance")[i][j] + between_group_term))

    def has_variance(index: Column) -> Column:
        is_included = isnotnull("weight")
        return F.min(when(is_included, col("low")[index])) < F.max(
            when(is_included, col("high")[index])
        )

    dx, dy = col("dx"), col("dy")
    coefficient = try_divide(
        comoment(x, y, dx * dy), sqrt(comoment(x, x, dx * dx) * comoment(y, y, dy * dy))
    )
    return (
        pairs_df.withColumn("weight", weight)
        .withColumns(
            {"dx": deviation_from_pooled_mean(x), "dy": deviation_from_pooled_mean(y)}
        )
        .groupBy(*pair_keys)
        .agg(when(has_variance(x) & has_variance(y), coefficient).alias("correlation"))
    )


def find_redundant_features(
    df: DataFrame, features: Sequence[str], target: str, threshold: float
) -> DataFrame:
    """Return each ``feature`` with its target correlation and its most correlated preceding feature.

    ``is_redundant`` is true if the absolute correlation with that feature is at least ``threshold``.
    """
    position_a, position_b = (
        array_position(lit(list(features)), col(name))
        for name in ("column_a", "column_b")
    )
    correlation = col("correlation")
    candidate = struct(
        F.abs(correlation), -position_b, col("column_b").alias("feature"), correlation
    )
    summary_df = (
        correlation_matrix(df, [*features, target])
        .groupBy(col("column_a").alias("feature"))
        .agg(
            F.max(when(col("column_b") == target, correlation)).alias(
                "target_correlation"
            ),
            F.max(
                when(
                    position_b.between(1, position_a - 1) & correlation.isNotNull(),
                    candidate,
                )
            ).alias("closest"),
        )
    )
    return summary_df.filter(col("feature") != target).select(
        "feature",
        "target_correlation",
        col("closest.feature").alias("closest_feature"),
        col("closest.correlation").alias("closest_correlation"),
        coalesce_false(F.abs("closest.correlation") >= threshold).alias("is_redundant"),
    )


def _moments_by_pattern(
    df: DataFrame, columns: Sequence[str], conditions: Sequence[Column]
) -> DataFrame:
    """Compute moments per ``pattern``, a bitmask of non-null columns followed by satisfied conditions.

    A placeholder pattern with no rows is appended so that every pair appears even for empty input.
    """
    flags = [*map(isnotnull, columns), *conditions]
    bits = (
        when(flag, 1 << bit).otherwise(0).cast("bigint")
        for bit, flag in enumerate(flags)
    )
    pattern = reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
    numeric_df = df.select(
        pattern.alias("pattern"),
        *(coalesce_zero(name).cast("double").alias(name) for name in columns)
    )

    # Explode to one row per column: all pairs in a single row would be too many aggregates for codegen.
    column_stats_df = (
        numeric_df.select("*", posexplode(array(*columns)).alias("position", "value"))
        .groupBy("pattern", "position")
        .agg(
            row_count().alias("rows"),
            struct(
                "position",
                avg("value").alias("mean"),
                F.min("value").alias("low"),
                F.max("value").alias("high"),
                array(*(covar_pop("value", name) for name in columns)).alias(
                    "covariance"
                ),
            ).alias("figures"),
        )
    )
    pattern_stats_df = column_stats_df.groupBy("pattern", "rows").agg(
        sort_array(collect_list("figures")).alias("figures")
    )
    moments_df = pattern_stats_df.select(
        "pattern",
        "rows",
        "figures.mean",
        "figures.low",
        "figures.high",
        "figures.covariance",
    )
    return moments_df.unionByName(
        df.sparkSession.range(1, numPartitions=1).toDF("pattern"),
        allowMissingColumns=True,
    )


def _has_bit(index: Column) -> Column:
    return getbit("pattern", index) == 1
