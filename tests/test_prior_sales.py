"""Test prior-month sales averages against a plain Python reference, using synthetic data."""

from datetime import date, timedelta
from statistics import fmean

import pytest

from shelfcast.operators.series import PRIOR_SALES_COLUMNS, with_prior_sales

KEYS_SCHEMA = "date date, store_id bigint, item_id string"


def test_prior_sales_handle_february_and_date_gaps_without_range_frames(spark):
    days = [
        date(2022, 12, 20) + timedelta(offset)
        for offset in (*range(110), *range(390, 407))
    ]
    sales = [
        (day, 1, "a", None if day.day == 27 else float(day.toordinal() % 17))
        for day in days
    ]
    lookup_keys = [
        (date(year, month, 9), 1, "a")
        for year in (2022, 2023, 2024)
        for month in range(1, 13)
    ]
    lookup_keys += [
        lookup_keys[14],
        (None, 1, "a"),
        (date(2023, 3, 1), 2, "a"),
        (date(2023, 3, 1), 1, None),
    ]
    daily_df = spark.createDataFrame(sales, f"{KEYS_SCHEMA}, quantity double")
    result_df = with_prior_sales(
        spark.createDataFrame(lookup_keys, KEYS_SCHEMA), daily_df
    )
    assert (
        "RangeFrame" not in result_df._jdf.queryExecution().optimizedPlan().toString()
    )
    rows = result_df.collect()
    assert len(rows) == len(lookup_keys)
    for row in rows:
        series_sales = [
            sale
            for sale in sales
            if row.date
            and sale[1:3] == (row.store_id, row.item_id)
            and sale[3] is not None
        ]
        for column, lookback_days in zip(
            PRIOR_SALES_COLUMNS, (7, 30, 9_999), strict=True
        ):
            prior_quantities = [
                quantity
                for day, *_, quantity in series_sales
                if 0 < (row.date.replace(day=1) - day).days <= lookback_days
            ]
            assert row[column] == (
                pytest.approx(fmean(prior_quantities)) if prior_quantities else None
            )
