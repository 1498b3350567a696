"""Test column expressions against their plain Python equivalents."""

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, struct

from shelfcast.functions import dates, metrics, numbers
from tests.support import assert_same_rows


def evaluate_expression(spark, values, data_type, expression) -> list:
    df = spark.createDataFrame(
        list(enumerate(values)), f"position int, value {data_type}"
    )
    return [
        row[0]
        for row in df.orderBy("position").select(expression(col("value"))).collect()
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_dmy_dates_are_parsed_strictly(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    valid = {
        "27.09.2024": date(2024, 9, 27),
        "1.9.2024": date(2024, 9, 1),
        "29.02.2024": date(2024, 2, 29),
    }
    invalid = [
        "29.02.2023",
        "31.11.2024",
        "10.13.2024",
        "0.1.2024",
        "1.1.0000",
        "27.09.24",
        "2024-09-27",
        "1/9/2024",
    ]
    invalid += [
        "001.9.2024",
        "1.9.20245",
        " 1.9.2024",
        "1.9.2024 08:00",
        "1.9.2024\n",
        "\u0661.9.2024",
        "",
        None,
    ]
    actual = evaluate_expression(
        spark, [*valid, *invalid], "string", dates.parse_dmy_date
    )
    assert actual == [*valid.values(), *[None] * len(invalid)]


def test_iso_dates_are_parsed_strictly(spark):
    date_strings = [
        "2024-02-29",
        "2023-02-29",
        "2024-2-9",
        "2024-02",
        "2024-02-29T00:00",
        " 2024-02-29",
        "29.02.2024",
    ]
    assert (
        evaluate_expression(spark, date_strings, "string", dates.parse_iso_date)
        == [date(2024, 2, 29)] + [None] * 6
    )


def test_calendar_expressions_over_leap_year(spark):
    days = [date(2023, 12, 25) + timedelta(days=offset) for offset in range(380)]
    seasons = (
        ["winter"] * 2 + ["spring"] * 3 + ["summer"] * 3 + ["autumn"] * 3 + ["winter"]
    )

    def build_calendar_struct(date_col):
        parts = dates.date_parts(column="value").values()
        return struct(
            *parts,
            dates.is_weekend(date_col),
            dates.season(date_col),
            dates.week_start(date_col),
            dates.year_month(date_col),
        )

    assert evaluate_expression(spark, days, "date", build_calendar_struct) == [
        (
            day.year,
            day.month,
            day.day,
            day.weekday(),
            day.weekday() > 4,
            seasons[day.month - 1],
        )
        + (day - timedelta(days=day.weekday()), f"{day:%Y-%m}")
        for day in days
    ]


def test_shift_month_crosses_year_boundaries():
    assert dates.shift_month(date(2024, 1, 31), -2) == date(2023, 11, 1)
    assert dates.shift_month(date(2024, 12, 2), 1) == date(2025, 1, 1)


def test_clip_lower_preserves_nulls(spark):
    assert evaluate_expression(
        spark, [-1.0, 2.0, None], "double", lambda value: numbers.clip_lower(value, 0.0)
    ) == [0, 2, None]


def test_sample_std_of_constant_values_is_exactly_zero(spark):
    df = spark.range(1000, numPartitions=7).selectExpr(
        "0.1D AS equal", "if(id = 3, 5D, NULL) AS one"
    )
    assert tuple(
        df.agg(numbers.sample_std("equal"), numbers.sample_std("one")).first()
    ) == (0.0, None)


def test_metrics_match_hand_computed_values(spark):
    pairs = [(2.0, 4.0), (-4.0, -3.0), (0.0, 1.0), (6.0, 2.0)]
    df = spark.createDataFrame(pairs, "quantity double, prediction double")
    scores_df = df.agg(
        *metrics.scores(
            metrics.rmse, metrics.mae, metrics.mape, metrics.bias, metrics.r2
        )
    )
    assert_same_rows(
        scores_df,
        [(np.sqrt(22 / 4), 2.0, 100 * (1 + 1 / 4 + 4 / 6) / 3, 0.0, 1 - 22 / 52)],
    )


def test_r2_of_constant_actuals_is_null(spark):
    df = spark.createDataFrame([(0.1, 4.0)] * 3, "quantity double, prediction double")
    assert df.agg(*metrics.scores(metrics.r2)).first().r2 is None
