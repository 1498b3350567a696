"""Test that each job with a reference SQL query returns the same schema and rows as that query."""

from functools import partial

import pyarrow as pa
import pytest

from shelfcast.jobs import JOBS
from shelfcast.plans.sql import list_query_names
from tests.support import (
    as_tuples,
    assert_same_rows,
    run_reference_sql,
    submit_concurrently,
)


@pytest.fixture(scope="module")
def results(request, spark):
    def run_job(name: str, data_dir: str) -> pa.Table:
        return JOBS[name](spark, data_dir).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    selected = [(case["name"], case["data"]) for case in cases]
    return submit_concurrently(
        {
            (name, data): partial(run_job, name, request.getfixturevalue(data))
            for name, data in selected
        }
    )


def column_types(table: pa.Table) -> list[tuple]:
    return [
        (field.name, getattr(field.type, "value_type", field.type))
        for field in table.schema
    ]


@pytest.mark.parametrize("name", list_query_names())
@pytest.mark.parametrize("data", ["small_dir", "awkward_dir", "empty_dir"])
def test_job_matches_reference_sql(request, results, data, name):
    actual = results[name, data].result()
    expected = run_reference_sql(name, request.getfixturevalue(data))
    assert column_types(actual) == column_types(expected)
    assert_same_rows(as_tuples(actual), as_tuples(expected))
