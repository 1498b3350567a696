"""Distributions of numeric columns: summary statistics, histograms, box plots and drift.

The functions take *samples*: expressions over the same DataFrame that are null for rows outside
the sample. This lets multiple columns, channels or periods share each scan. A sample is keyed by
a tuple of labels, which are returned in the ``label_cols`` columns.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    ln,
    map_from_entries,
    percentile_approx,
    posexplode,
    sequence,
    struct,
    try_divide,
    try_element_at,
    when,
)

from shelfcast.functions.numbers import coalesce_zero, sample_std, total
from shelfcast.functions.reshape import alias_columns, explode_records
from shelfcast.operators.cleaning import is_iqr_outlier, count_edges_below
from shelfcast.operators.quantiles import QUARTILES, exact_quantiles, order_statistics
from shelfcast.reporting import collect_metrics
from shelfcast.sources.workspace import create_small_df

Samples = Mapping[tuple[str, ...], Column]

DRIFT_BINS = 10
_DRIFT_COUNT_COLUMNS = ("reference_count", "current_count")

# Lower bound on bin proportions in the population stability index (PSI); keeps the logarithm finite.
MIN_BIN_PROPORTION = 0.0001


def describe_samples(
    df: DataFrame, label_cols: Sequence[str], samples: Samples
) -> DataFrame:
    """Compute each sample's count, mean, sample standard deviation, min, exact quartiles and max."""
    df, samples = _project_samples(df, samples)
    quartiles = exact_quantiles(df, samples, QUARTILES)
    return df.select(
        explode_records(
            {
                **dict(zip(label_cols, labels)),
                "value_count": count(value),
                "mean_value": avg(value),
                "std_value": sample_std(value),
                "min_value": F.min(value),
                **_literal_columns(("p25", "p50", "p75"), quartiles[labels]),
                "max_value": F.max(value),
            }
            for labels, value in samples.items()
        )
    )


def box_stats(df: DataFrame, label_cols: Sequence[str], samples: Samples) -> DataFrame:
    """Compute quartiles, whiskers (the most extreme non-outliers) and outlier count per non-empty sample."""
    df, samples = _project_samples(df, samples)
    records = []
    for labels, (q1, q2, q3) in exact_quantiles(df, samples, QUARTILES).items():
        value = samples[labels]
        is_outlier = is_iqr_outlier(value, q1, q3)
        records.append(
            {
                **dict(zip(label_cols, labels)),
                "row_count": count(value),
                **_literal_columns(("q1", "q2", "q3"), (q1, q2, q3)),
                "whisker_low": F.min(when(~is_outlier, value)),
                "whisker_high": F.max(when(~is_outlier, value)),
                "outlier_count": count_if(is_outlier),
            }
        )
    return df.select(explode_records(records)).filter(col("row_count") > 0)


def histogram(
    df: DataFrame, label_cols: Sequence[str], samples: Samples, num_bins: int
) -> DataFrame:
    """Compute the ``row_count`` per equal-width ``bin`` for each non-empty sample, including empty bins.

    The maximum falls into the last bin. A constant sample has a single bin.
    """
    sample_index = col("slot")
    bounds = collect_metrics(
        df,
        low=array(*map(F.min, samples.values())),
        high=array(*map(F.max, samples.values())),
    )
    low, high = (
        lit(bounds[bound]).cast("array<double>")[sample_index]
        for bound in ("low", "high")
    )
    bin_index = least(
        floor(coalesce_zero(try_divide(num_bins * (col("value") - low), high - low))),
        lit(num_bins - 1),
    )

    values_df = df.select(
        posexplode(array(*samples.values())).alias("slot", "value")
    ).dropna()
    counts_df = values_df.groupBy(
        sample_index, bin_index.cast("int").alias("bin")
    ).count()
    count_maps_df = counts_df.groupBy(sample_index).agg(
        map_from_entries(collect_list(struct("bin", "count"))).alias("counts")
    )
    all_bins = explode(sequence(lit(0), when(low < high, num_bins - 1).otherwise(0)))
    return count_maps_df.withColumn("bin", all_bins).select(
        *alias_columns(
            {
                name: lit(list(labels))[sample_index]
                for name, labels in zip(label_cols, zip(*samples))
            }
        ),
        "bin",
        (low + col("bin") * (high - low) / num_bins).alias("lower_edge"),
        (low + (col("bin") + 1) * (high - low) / num_bins).alias("upper_edge"),
        coalesce_zero(try_element_at("counts", "bin")).alias("row_count"),
    )


def approx_percentiles(
    df: DataFrame,
    label_cols: Sequence[str],
    samples: Samples,
    percentiles: Sequence[int],
    accuracy: int,
) -> DataFrame:
    """Compute a single-pass ``estimate`` per sample and ``percentile``, with a rank error of 1 / ``accuracy``."""
    probabilities = [percentile / 100 for percentile in percentiles]
    estimates_df = df.select(
        explode_records(
            {
                **dict(zip(label_cols, labels)),
                "value_count": count(value),
                "estimates": percentile_approx(value, probabilities, accuracy),
            }
            for labels, value in samples.items()
        )
    )
    exploded_df = estimates_df.select(
        "*", posexplode(lit(list(percentiles))).alias("position", "percentile")
    )
    return exploded_df.select(
        *label_cols,
        "percentile",
        "value_count",
        get("estimates", "position").alias("estimate"),
    )


def population_stability_index(
    df: DataFrame, sample_pairs: Mapping[str, tuple[Column, Column]]
) -> DataFrame:
    """Measure the drift between each ``subject``'s pair of (reference, current) samples.

    ``psi`` is computed over the reference sample's deciles and is null if either sample is empty.
    """

    def decile_positions(size: int) -> list[int]:
        return [(decile * size - 1) // DRIFT_BINS for decile in range(1, DRIFT_BINS)]

    reference_stats = order_statistics(
        df,
        {subject: pair[0] for subject, pair in sample_pairs.items()},
        decile_positions,
    )
    df, bin_indices = _project_samples(
        df,
        {
            (subject, count_col): count_edges_below(
                value, sorted(set(reference_stats[subject].at.values()))
            )
            for subject, pair in sample_pairs.items()
            for count_col, value in zip(_DRIFT_COUNT_COLUMNS, pair)
        },
    )
    binned_df = df.select(
        explode_records(
            {
                "subject": subject,
                "bin": bin_index,
                **{name: name == count_col for name in _DRIFT_COUNT_COLUMNS},
            }
            for (subject, count_col), bin_index in bin_indices.items()
        )
    )
    subjects_df = create_small_df(
        df.sparkSession, [[subject] for subject in sample_pairs], "subject string"
    )
    counts_df = (
        binned_df.dropna()
        .groupBy("subject", "bin")
        .agg(*(count_if(name).alias(name) for name in _DRIFT_COUNT_COLUMNS))
        .unionByName(subjects_df, allowMissingColumns=True)
    )
    totals_df = (
        counts_df.withColumn("psi", _psi_term("subject"))
        .groupBy("subject")
        .agg(*(total(name).alias(name) for name in (*_DRIFT_COUNT_COLUMNS, "psi")))
    )
    return totals_df.withColumn(
        "psi", when(least(*_DRIFT_COUNT_COLUMNS) > 0, col("psi"))
    )


def category_drift(
    reference_df: DataFrame, current_df: DataFrame, dimensions: Mapping[str, Column]
) -> DataFrame:
    """Compute the reference and current row counts and the PSI term per ``dimension`` and ``category``."""
    categories = explode_records(
        {"dimension": name, "category": value.cast("string")}
        for name, value in dimensions.items()
    )
    inputs = zip((reference_df, current_df), _DRIFT_COUNT_COLUMNS)
    tagged_reference_df, tagged_current_df = (
        df.select(categories, lit(count_col).alias("side")) for df, count_col in inputs
    )
    count_exprs = (
        count_if(col("side") == count_col).alias(count_col)
        for count_col in _DRIFT_COUNT_COLUMNS
    )
    counts_df = (
        tagged_reference_df.union(tagged_current_df)
        .groupBy("dimension", "category")
        .agg(*count_exprs)
    )
    return counts_df.withColumn("psi", _psi_term("dimension"))


def _psi_term(partition_col: str) -> Column:
    """Return a bin's contribution to the PSI, based on its share of the counts within ``partition_col``."""
    window = Window.partitionBy(partition_col)
    expected, actual = (
        greatest(try_divide(name, F.sum(name).over(window)), lit(MIN_BIN_PROPORTION))
        for name in _DRIFT_COUNT_COLUMNS
    )
    return (actual - expected) * ln(actual / expected)


def _project_samples(df: DataFrame, samples: Samples) -> tuple[DataFrame, Samples]:
    """Project the samples to double columns so that each expression is evaluated only once per row."""
    columns = {
        f"sample_{index}": value.cast("double")
        for index, value in enumerate(samples.values())
    }
    return df.select(*alias_columns(columns)), dict(zip(samples, map(col, columns)))


def _literal_columns(
    names: Sequence[str], values: Sequence[float | None]
) -> dict[str, Column]:
    return {name: lit(value).cast("double") for name, value in zip(names, values)}
