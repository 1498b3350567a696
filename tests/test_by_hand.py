"""Test jobs against hand-computed expected values on seven synthetic sales records."""

from datetime import date
from functools import partial
from math import log, sqrt

import pytest

from shelfcast.jobs import JOBS
from tests.support import assert_same_rows, submit_concurrently
from tests.tables import write_tables

AUG_3 = date(2024, 8, 3)
AUG_26 = date(2024, 8, 26)
SEP_1 = date(2024, 9, 1)
SEP_2 = date(2024, 9, 2)

# Item a sells 2, 4, 6 and 5 + 3 units in store 1. Item b sells 10 units in store 2, followed by a return of 2.
TABLES = {
    "offline_sales": [
        (0, AUG_3, "a", 1, 2.0, 4.0, 8.0),
        (1, AUG_26, "a", 1, 4.0, 3.0, 12.5),
        (2, AUG_26, "b", 2, 10.0, None, 1.0),
        (3, SEP_1, "a", 1, 6.0, 2.0, 12.0),
        (4, SEP_2, "a", 1, 5.0, 1.0, 5.005),
    ],
    "online_sales": [
        (0, SEP_2, "a", 1, 3.0, 1.0, None),
        (1, SEP_2, "b", 2, -2.0, None, None),
    ],
    "product_catalog": [
        ("a", "Food", "Milk", None, 1.0, None, 3.0),
        ("c", "Food", "Milk", "Whole", 2.0, None, None),
        ("d", "Food", None, None, None, None, None),
    ],
    "stores": [(1, "Mini", "Ash", 100.0), (2, "Maxi", None, 900.0)],
    "holidays": [(SEP_1, "Fair"), (SEP_1, None)],
    "price_history": [
        (0, AUG_26, "a", 1, 3.0),
        (1, AUG_26, "a", 1, 2.5),
        (2, SEP_1, "a", 1, None),
    ],
    "discounts_history": [
        (0, SEP_2, "a", 1, 0.5, None),
        (1, SEP_2, "a", 1, 0.75, None),
    ],
    "forecast_requests": [
        (1, "a", 1, "7.10.2024"),
        (2, "b", 1, "31.11.2024"),
        (3, "b", 2, None),
    ],
    "submitted_forecast": [(1, 2.0), (2, 4.0), (3, 10.0)],
}

EXPECTED_STDDEV = sqrt(82 / 6)

# Job name -> (selected columns, filter condition, expected rows).
CASES = {
    "lag_features": (
        "quantity, lag_1, lag_7, lag_30",
        "date >= '2024-09-01'",
        [(6.0, None, None, None), (8.0, 6.0, 4.0, 2.0), (-2.0, None, 10.0, None)],
    ),
    "rolling_means": (
        "quantity, mean_7, mean_30",
        "item_id = 'a'",
        [(2.0, None, None), (4.0, None, 2.0), (6.0, 4.0, 3.0), (8.0, 5.0, 4.0)],
    ),
    "date_gaps": (
        "item_id, day(gap_start), missing_days",
        "true",
        [("a", 4, 22), ("a", 27, 5), ("b", 27, 6)],
    ),
    "rolling_backtest": (
        "month(cutoff), row_count, cold_rows, rmse, mae",
        "cutoff >= '2024-07-01'",
        [
            (7, 0, 0, None, None),
            (8, 3, 3, sqrt(120 / 3), 16 / 3),
            (9, 3, 0, sqrt((9 + 25 + 144) / 3), 20 / 3),
        ],
    ),
    "baseline_scoreboard": (
        "model, rmse, r2, rank",
        "true",
        [
            (model, sqrt(178 / 3), 1 - 178 / 56, rank)
            for rank, model in enumerate(("mean", "median", "month"), 1)
        ],
    ),
    "error_by_segment": (
        "segment, row_count, mae, mape",
        "level = 'dept'",
        [("Food", 2, 4.0, 50 * (3 / 6 + 5 / 8)), ("Unknown", 1, 12.0, 600.0)],
    ),
    "forecast_error_drift": (
        "day(week_start), row_count, bias, rmse_ratio",
        "true",
        [
            (29, 1, -2.0, 1.0),
            (26, 3, -20 / 3, sqrt(152 / 3) / 2),
            (2, 2, -3.0, sqrt(68 / 2) / 2),
        ],
    ),
    "distribution_drift": (
        "subject, reference_count, current_count, psi",
        "true",
        [
            (
                "quantity",
                3,
                4,
                2 * (1 / 4 - 1 / 3) * log(3 / 4) + (1 / 2 - 1 / 3) * log(3 / 2),
            ),
            ("price_base", 2, 3, 0.5 * log(2) + (0.0001 - 0.5) * log(0.0001 / 0.5)),
            ("forecast", 3, 3, 0.0),
        ],
    ),
    # Feature index order: four dates, three weekdays, two items, two months, the price, two stores and the year.
    "one_hot_requests": (
        "row_id, feature, feature_index",
        "row_id < 3",
        [
            (1, "day_of_week=0", 4),
            (1, "item_id=a", 7),
            (1, "store_id=1", 12),
            (1, "year=2024", 14),
        ]
        + [(2, "item_id=b", 8), (2, "store_id=1", 12)],
    ),
    "redundant_features": (
        "*",
        "feature IN ('price_base', 'year', 'month')",
        [
            ("price_base", -1.0, None, None, False),
            ("year", None, None, None, False),
            ("month", -2 / sqrt(1.5 * 280 / 3), "price_base", -2 / sqrt(5), False),
        ],
    ),
    "sales_price_audit": (
        "line_id, shelf_price, promo_price, price_status, amount_matches",
        "channel = 'offline'",
        [
            (0, None, None, "unknown", True),
            (1, 3.0, None, "match", False),
            (2, None, None, "unknown", None),
            (3, 3.0, None, "below", True),
            (4, 3.0, 0.5, "above", True),
        ],
    ),
    "item_popularity": (
        "*",
        "true",
        [("a", 4.0, 20.0, 20 / 28), ("b", 4.0, 8.0, 8 / 28)],
    ),
    "moving_average_forecast": (
        "*",
        "true",
        [(1, 0.0, 7.0), (2, 0.0, 0.0), (3, 0.0, -2.0)],
    ),
    "category_codes": (
        "category, code, row_count",
        "column_name IN ('format', 'city')",
        [("Maxi", 0, 2), ("Mini", 1, 5), ("Ash", 0, 5)],
    ),
    "level_aggregates": (
        "group_key, row_count, total_quantity, mean_price",
        "level IN ('month', 'class')",
        [
            ("2024-08", 3, 16.0, 3.5),
            ("2024-09", 4, 12.0, 4 / 3),
            ("Milk", 5, 20.0, 2.2),
        ],
    ),
    "scaled_features": (
        "quantity_z, quantity_unit, price_z, price_unit",
        "channel = 'online'",
        [
            (-1 / EXPECTED_STDDEV, 5 / 12, -1.2 / sqrt(1.7), 0.0),
            (-6 / EXPECTED_STDDEV, 0.0, None, None),
        ],
    ),
    "size_and_price_bands": (
        "line_id, price_band, size_band",
        "channel = 'offline'",
        [(0, 4, 1), (1, 3, 1), (2, None, 4), (3, 2, 1), (4, 1, 1)],
    ),
    "trim_iqr_outliers": ("quantity", "item_id = 'b'", [(10.0,), (-2.0,)]),
    "month_profile": (
        "month, month_mean, mean_of_months",
        "item_id = 'a'",
        [(8, 3.0, 23 / 6), (9, 14 / 3, 23 / 6)],
    ),
    "series_inventory": (
        "*",
        "true",
        [("a", 1, 4, 1, 4, AUG_3, SEP_2), ("b", 2, 1, 1, 2, AUG_26, SEP_2)],
    ),
    "series_stats": (
        "*",
        "true",
        [
            ("a", 1, 4.0, sqrt(2.5), 6.0, 2.2, sqrt(1.7)),
            ("b", 2, 4.0, sqrt(72), 10.0, None, None),
        ],
    ),
    "request_series_features": ("*", "row_id = 2", [(2, 4.0, 0.0, 8.0, 2.2, 0.0)]),
    "promotion_flags": (
        "date, item_id, quantity, promo_price",
        "is_promoted",
        [(SEP_2, "a", 8.0, 0.5)],
    ),
    "calendar_features": (
        "day, day_of_week, is_weekend, season, is_holiday",
        "item_id = 'a' AND day < 26",
        [
            (3, 5, True, "summer", False),
            (1, 6, True, "autumn", True),
            (2, 0, False, "autumn", False),
        ],
    ),
    "catalog_imputation": (
        "item_id, class_name, weight_volume, weight_netto, fatness",
        "item_id > 'a'",
        [("c", "Milk", 2.0, None, 3.0), ("d", "Unknown", 1.5, None, 3.0)],
    ),
    "item_totals_iqr": ("*", "true", [(2, 11.75, 15.25, 3.5)]),
    "item_totals_ranked": ("*", "true", [("a", 17.0, 1), ("b", 10.0, 2)]),
    "monthly_totals": ("*", "true", [("2024-08", 16.0), ("2024-09", 11.0)]),
    "daily_totals": (
        "*",
        "true",
        [(AUG_3, 2.0), (AUG_26, 14.0), (SEP_1, 6.0), (SEP_2, 5.0)],
    ),
    "time_split": (
        "quantity, seen_in_train",
        "split = 'validation'",
        [(6.0, True), (8.0, True), (-2.0, True)],
    ),
    "data_quality_by_month": (
        "*",
        "channel = 'online'",
        [("online", "2024-09", 2, 0, 2, 1, 1, 0, 0)],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    data_dir = write_tables(tmp_path_factory.mktemp("by-hand"), **TABLES)

    def run_job(name: str, columns: str, condition: str) -> list:
        return (
            JOBS[name](spark, data_dir)
            .filter(condition)
            .selectExpr(*columns.split(", "))
            .collect()
        )

    return submit_concurrently(
        {name: partial(run_job, name, *case[:2]) for name, case in CASES.items()}
    )


@pytest.mark.parametrize("name", CASES)
def test_job_matches_hand_computed_values(results, name):
    assert_same_rows(results[name].result(), CASES[name][2])
