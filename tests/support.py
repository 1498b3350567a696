"""Test helpers for comparing results and reading job output."""

import csv
import math
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
import numpy as np
from pyspark.sql import DataFrame

from shelfcast.plans.sql import build_query
from shelfcast.sources.schemas import TABLE_SCHEMAS


def run_reference_sql(query_name: str, data_dir: str):
    """Run the named SQL query in DuckDB on the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(build_query(query_name)).to_arrow_table()


def as_tuples(table) -> list[tuple]:
    """Return the rows of an Arrow table as tuples."""
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that both inputs have the same rows, ignoring order and floating-point rounding error."""
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} is not {right}"
    assert len(actual_rows) == len(expected_rows)


def submit_concurrently(tasks: Mapping[object, Callable]) -> dict[object, Future]:
    """Submit Spark computations to a thread pool, since small jobs spend most of their time waiting."""
    pool = ThreadPoolExecutor(6)
    futures = {name: pool.submit(task) for name, task in tasks.items()}
    pool.shutdown(wait=False)
    return futures


def read_published_csv(output_path: Path) -> tuple[list[str], list[list[str]]]:
    """Read the header and rows of the latest published CSV output without using Spark."""
    version_dir = sorted(output_path.glob("v*/_PUBLISHED"))[-1].parent
    header, rows = None, []
    for part_file in sorted(version_dir.glob("part-*.csv")):
        with part_file.open(newline="", encoding="utf-8") as file:
            header, *part_rows = csv.reader(file)
        rows += part_rows
    return header, rows


def read_published_forecast(output_dir: Path, name: str = "forecast") -> list[tuple]:
    """Read the rows of a published forecast in file order."""
    header, rows = read_published_csv(output_dir / name)
    assert header == ["row_id", "quantity"]
    return [
        (int(row_id) if row_id else None, float(quantity) if quantity else None)
        for row_id, quantity in rows
    ]


def root_mean_square(errors) -> float:
    """Return the RMSE of the given errors."""
    return float(np.sqrt(np.mean(np.square(errors))))


def _sorted_rows(rows: DataFrame | Iterable) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_float_reprs = [repr(value) for value in row if not isinstance(value, float)]
        return non_float_reprs, [
            float(f"{value:.9g}") for value in row if isinstance(value, float)
        ]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
