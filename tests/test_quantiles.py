"""Test exact quantiles and grouped medians against NumPy and hand-computed values."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, count, when

from shelfcast.operators.quantiles import aggregate_with_median, exact_quantiles
from shelfcast.sources.workspace import create_small_df
from tests.support import assert_same_rows

FRACTIONS = (0, 0.01, 0.25, 0.5, 0.99, 1)

SAMPLES = {
    "continuous": np.random.default_rng(1).normal(0, 1000, 5000),
    "adjacent doubles": 1000 + np.arange(3000) * np.spacing(1000.0),
    "all magnitudes": np.array(
        [sign * 10.0**power for sign in (-1, 1) for power in range(-300, 301, 7)]
        + [0, -0.0]
    ),
    "mostly one value": np.array([1.0] * 990 + list(range(10))),
    "single": np.array([-2.5]),
}


def make_samples_df(spark):
    records = [
        (name, value) for name, values in SAMPLES.items() for value in values.tolist()
    ]
    records += [("no values", None), ("single", None), (None, 1.0)]
    return create_small_df(spark, records, "name string, value double")


def test_exact_quantiles_match_numpy_on_edge_case_distributions(spark):
    columns = {
        name: when(col("name") == name, col("value"))
        for name in (*SAMPLES, "no values")
    }
    actual = exact_quantiles(make_samples_df(spark), columns, FRACTIONS)
    assert actual.pop("no values") == [None] * len(FRACTIONS)
    for name, values in SAMPLES.items():
        np.testing.assert_allclose(
            actual[name], np.quantile(values, FRACTIONS), rtol=1e-13, err_msg=name
        )
    assert abs(
        actual["adjacent doubles"][2] - np.quantile(SAMPLES["adjacent doubles"], 0.25)
    ) <= np.spacing(1000.0)


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(
        st.floats(-1e9, 1e9) | st.sampled_from([0.0, 1.0, 1.001]),
        min_size=1,
        max_size=40,
    )
)
def test_exact_quantiles_match_numpy_on_arbitrary_values(spark, values):
    df = create_small_df(spark, [[value] for value in values], "value double")
    actual = exact_quantiles(df, {"value": col("value")}, FRACTIONS)["value"]
    np.testing.assert_allclose(
        actual, np.quantile(values, FRACTIONS), rtol=1e-9, atol=1e-5
    )


def test_quantile_at_integer_rank_has_no_interpolation_error(spark):
    df = spark.range(101).select((col("id") * 0.1).alias("value"))
    assert exact_quantiles(df, {"value": col("value")}, (0.29, 0.57))["value"] == [
        29 * 0.1,
        57 * 0.1,
    ]


@pytest.mark.parametrize(
    "max_group_values",
    [1, 1500, 8000, 10**9],
    ids=["all", "some", "few values", "none"],
)
def test_grouped_medians_are_independent_of_group_size_threshold(
    spark, max_group_values
):
    result_df = aggregate_with_median(
        make_samples_df(spark),
        ["name"],
        "value",
        "median",
        count("value"),
        max_group_values=max_group_values,
    )
    expected = [
        (name, len(values), float(np.median(values)))
        for name, values in SAMPLES.items()
    ]
    assert_same_rows(result_df, [*expected, ("no values", 0, None)])


@pytest.mark.parametrize("max_group_values", [1, 10**9])
def test_weighted_medians_treat_weights_as_frequencies(spark, max_group_values):
    records = [
        ("even", 1.0, 2),
        ("even", 4.0, 1),
        ("even", 10.0, 1),
        ("odd", 1.0, 1),
        ("odd", 7.0, 10**10),
    ]
    df = create_small_df(spark, records, "name string, value double, times bigint")
    result_df = aggregate_with_median(
        df,
        ["name"],
        "value",
        "median",
        weight="times",
        max_group_values=max_group_values,
    )
    assert_same_rows(result_df, [("even", 2.5), ("odd", 7.0)])
