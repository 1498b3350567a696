"""Builders for test input tables. All rows, API calls and files are synthetic, and malformed ones are intentional."""

import json
import math
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from shelfcast.sources.schemas import TABLE_SCHEMAS

NAN = float("nan")
LAST_DAY = date(2024, 9, 30)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def write_rows(path: Path, table: str, rows: list[tuple]) -> None:
    """Write rows to a single Parquet file using the named table's schema."""
    schema = pa.schema(
        (name, _ARROW_TYPES[dtype])
        for name, dtype in TABLE_SCHEMAS[table].types.items()
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_tables(folder: Path, **rows: list[tuple]) -> str:
    """Write all input tables, creating an empty table for any that are omitted."""
    for table in TABLE_SCHEMAS:
        write_rows(folder / f"{table}.parquet", table, rows.get(table, []))
    return str(folder)


def sales(*rows: tuple) -> list[tuple]:
    """Build sequentially numbered sales rows from (ISO date, item, store, quantity, price) tuples."""
    return [
        (
            line_number,
            day and date.fromisoformat(day),
            item,
            store,
            quantity,
            price,
            None,
        )
        for line_number, (day, item, store, quantity, price) in enumerate(rows)
    ]


def make_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate tables of edge-case values, with low key cardinality to force duplicate keys."""
    choice = random.Random(seed).choice
    items = [
        "a",
        "a",
        "a",
        "A",
        "a ",
        "",
        "00000047e007",
        "\xe9",
        "e\u0301",
        "\U0001f34e",
        "\uff5e",
        "unlisted",
        None,
    ]
    stores = [1, 1, 2, 3, 10, 99, None]
    boundary_dates = [
        date(2022, 9, 1),
        date(2023, 9, 15),
        date(2023, 10, 3),
        date(2023, 11, 30),
        date(2023, 12, 1),
    ]
    boundary_dates += [
        date(2024, 2, 29),
        date(2024, 4, 1),
        date(2024, 6, 30),
        date(2024, 7, 1),
        date(2024, 8, 1),
        None,
    ]
    dates = boundary_dates + [
        LAST_DAY - timedelta(days=days_ago)
        for days_ago in (0, 1, 2, 6, 7, 8, 29, 30, 31, 37)
    ]
    quantities = [1.0, 1.0, 2.0, 3.0, 0.0, -1.0, 0.125, 7.5, 12.0, 4000.0, None, NAN]
    prices = [9.75, 9.75, 10.25, 0.0, 14.5, 975.0, None, NAN]
    request_dates = [
        "01.10.2024",
        "1.10.2024",
        "31.10.2024",
        "30.9.2024",
        "29.02.2024",
        "31.11.2024",
        "27.09.24",
    ]
    request_dates += [
        "2024-10-01",
        " 1.10.2024",
        "01.10.2024\n",
        "\u0661.10.2024",
        "01.10.0000",
        "",
        None,
    ]

    def make_log_rows(count: int, *column_values: list) -> list[tuple]:
        rows = [
            (choice(dates), choice(items), choice(stores), *map(choice, column_values))
            for _ in range(count)
        ]
        rows_in_arrival_order = (
            sorted(rows[count // 10 :], key=lambda row: row[0] or date.min)
            + rows[: count // 5]
        )
        return [(3 * i + 5, *row) for i, row in enumerate(rows_in_arrival_order)]

    categories = [
        ("Dairy", "Milk"),
        ("Dairy", "Milk"),
        ("Dairy", None),
        (None, "Milk"),
        ("Unknown", "Milk"),
        ("", ""),
    ]
    catalog_items = [
        item for item in dict.fromkeys(items) if item not in ("unlisted", None)
    ] + ["unsold", "unsold too"]
    numeric_values = [0.5, 1.0, 2.25, None, None, NAN]
    return {
        "offline_sales": make_log_rows(900, quantities, prices, prices),
        "online_sales": make_log_rows(300, quantities, prices, prices)
        + [(9000, LAST_DAY, "blank", 1, None, None, None)],
        "product_catalog": [
            (
                item,
                *categories[i % len(categories)],
                choice(["Whole", None]),
                choice(numeric_values),
                choice(numeric_values),
                None,
            )
            for i, item in enumerate(catalog_items)
        ],
        "stores": [
            (1, "Mini", "Ash", 200.0),
            (2, "mini", None, 900.0),
            (3, None, "Ash", None),
            (10, "Mini", "", NAN),
        ]
        + [(11, "Maxi", "Elm", 200.0)],
        "price_history": make_log_rows(60, prices),
        "discounts_history": make_log_rows(300, prices, ["coupon", None]),
        "holidays": [
            (LAST_DAY, "Fair"),
            (LAST_DAY, "Fair"),
            (LAST_DAY, "Harvest"),
            (date(2023, 12, 1), None),
        ],
        "forecast_requests": [
            (
                7 * i % 600,
                choice([*items, "unsold", "new", "blank"]),
                choice(stores),
                choice(request_dates),
            )
            for i in range(400)
        ],
        "submitted_forecast": [
            (choice([*range(0, 700, 3), None, None]), choice(quantities))
            for _ in range(300)
        ],
    }


SYNTHETIC_BASE_DEMAND = {"bread": 40.0, "milk": 20.0, "eggs": 8.0, "salt": 2.0}


def synthetic_quantity(item: str, store: int, day: date) -> float:
    """Return noise-free demand: a base level scaled by a trend and by weekly and yearly seasonality."""
    ordinal = day.toordinal()
    trend = 1 + 0.15 * (day - LAST_DAY).days / 365
    seasonality = 0.3 * math.sin(2 * math.pi * ordinal / 7) + 0.2 * math.cos(
        2 * math.pi * ordinal / 365.25
    )
    return SYNTHETIC_BASE_DEMAND[item] * store * trend * (1 + seasonality)


def expected_request_quantity(item: str, store: int, request_date: str) -> float:
    """Return the ``synthetic_quantity`` for a forecast request with a DD.MM.YYYY date."""
    return synthetic_quantity(
        item, store, datetime.strptime(request_date, "%d.%m.%Y").date()
    )


def make_synthetic_tables(seed: int = 11) -> dict[str, list[tuple]]:
    """Generate two years of ``synthetic_quantity`` sales with noise and gaps, plus a few edge-case series."""
    rng = random.Random(seed)

    def iso_date(days_ago: int) -> str:
        return (LAST_DAY - timedelta(days=days_ago)).isoformat()

    def noisy_quantity(item: str, store: int, days_ago: int) -> float:
        return round(
            synthetic_quantity(item, store, date.fromisoformat(iso_date(days_ago)))
            * rng.gauss(1, 0.05),
            3,
        )

    regular_rows = [
        (
            iso_date(days_ago),
            item,
            store,
            noisy_quantity(item, store, days_ago),
            rng.choice([4.5, 5.0, 5.5]),
        )
        for days_ago in range(730, -1, -1)
        for item in SYNTHETIC_BASE_DEMAND
        for store in (1, 2)
        if rng.random() < 0.9
    ]
    edge_case_rows = [
        (iso_date(days_ago), "constant", 1, 5.0, 3.0) for days_ago in range(90)
    ]
    edge_case_rows += [
        (iso_date(days_ago), "29 rows", 1, 4.0, 3.0) for days_ago in range(29)
    ]
    edge_case_rows += [
        (iso_date(40 + i % 2), "30 rows", 1, 1.0, 3.0) for i in range(30)
    ]
    edge_case_rows += [(iso_date(3), "one day", 1, 2.0, 3.0)] * 40
    edge_case_rows += [
        (iso_date(days_ago), "returns", 1, -1.0, None) for days_ago in range(70)
    ]
    edge_case_rows += [
        (iso_date(days_ago), "blank", 1, None, NAN) for days_ago in range(5)
    ]
    edge_case_rows += [
        (None, "milk", 1, 9.0, 1.0),
        (iso_date(1), None, 1, 9.0, 1.0),
        (iso_date(1), "milk", None, 9.0, 1.0),
    ]

    october_dates = [f"{day}.10.2024" for day in range(1, 29)]
    requests = [
        (item, store, request_date)
        for item in SYNTHETIC_BASE_DEMAND
        for store in (1, 2)
        for request_date in october_dates
    ]
    edge_case_items = (
        "constant",
        "29 rows",
        "30 rows",
        "one day",
        "returns",
        "blank",
        "new",
        None,
    )
    requests += [(item, 1, "05.10.2024") for item in edge_case_items]
    requests += [
        ("milk", 1, "01.10.2024"),
        ("milk", None, "1.10.2024"),
        ("milk", 1, "31.11.2024"),
        ("milk", 1, None),
    ]

    payloads = [
        json.dumps({"item_id": item, "store_id": store, "date": request_date})
        for item, store, request_date in requests
    ]
    payloads += [
        '{"item_id": "milk", "store_id": "1", "date": "1.10.2024"}',
        '{"item_id": "milk"}',
        "{broken",
        None,
    ]
    start_time = datetime(2024, 9, 24, tzinfo=UTC)
    api_calls = [
        (i, start_time + timedelta(minutes=7 * i), payload)
        for i, payload in enumerate(payloads)
    ]
    return {
        "offline_sales": sales(*regular_rows),
        "online_sales": sales(*edge_case_rows),
        "product_catalog": [
            (item, "Food", item[0], None, None, None, None)
            for item in SYNTHETIC_BASE_DEMAND
        ],
        "stores": [(1, "Mini", "Ash", 200.0), (2, "Maxi", None, 900.0)],
        "price_history": [(0, date(2024, 1, 1), "milk", 1, 5.0)],
        "discounts_history": [(0, date(2024, 9, 2), "milk", 1, 4.0, "coupon")],
        "forecast_requests": [
            (1000 - i, *request) for i, request in enumerate(requests)
        ],
        "api_requests": api_calls + api_calls[::9],
    }
