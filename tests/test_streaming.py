"""Test streaming jobs and incremental merges with late data, duplicates, restarts and crashes."""

import threading
import time
from datetime import UTC, date, datetime

import pytest
from pyspark.errors import StreamingQueryException
from shelfcast.plans import live
from shelfcast.sources.keyed_table import KeyedTable
from shelfcast.sources.schemas import API_REQUESTS, OFFLINE_SALES
from shelfcast.sources.workspace import create_small_df
from shelfcast.streaming.daily_table import DailySalesTable
from tests.support import as_tuples, assert_same_rows, run_reference_sql
from tests.tables import make_edge_case_tables, sales, write_rows, write_tables

MONDAY = date(2024, 9, 2)
TUESDAY = date(2024, 9, 3)
LONG_AGO = date(2024, 1, 5)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that writes one landing file per table, runs the job and returns its result."""

    def run_job(job, data_dir="", **tables):
        for table, rows in tables.items():
            table_dir = tmp_path / "landing" / table
            write_rows(
                table_dir / f"{len(list(table_dir.glob('*')))}.parquet", table, rows
            )
        return job(
            spark,
            data_dir,
            landing_dir=str(tmp_path / "landing"),
            output_dir=str(tmp_path / "out"),
        )

    return run_job


def crash_after_upsert(patch) -> None:
    original_upsert = KeyedTable.upsert

    def upsert_then_raise(table, df):
        original_upsert(table, df)
        raise OSError("crash made up for the test")

    patch.setattr(KeyedTable, "upsert", upsert_then_raise)


def test_daily_rollup_counts_rows_exactly_once_after_crash(deliver, monkeypatch):
    initial_sales = sales(
        ("2024-09-02", "a", 1, 2.0, 10.0),
        ("2024-09-02", "a", 1, 2.0, 10.0),
        (None, "a", 1, 5.0, 1.0),
    )
    deliver(live.stream_daily_rollup, offline_sales=initial_sales, online_sales=[])
    late_sales = sales(
        ("2024-09-02", "a", 1, None, 13.0), ("2024-01-05", "a", 1, None, None)
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        crash_after_upsert(patch)
        deliver(live.stream_daily_rollup, online_sales=late_sales)
    resumed_df = deliver(live.stream_daily_rollup)
    assert_same_rows(
        resumed_df, [(MONDAY, 1, "a", 4.0, 11.0, 3), (LONG_AGO, 1, "a", 0.0, None, 1)]
    )


def test_out_of_order_price_does_not_overwrite_newer_price(deliver):
    deliver(
        live.stream_last_price,
        price_history=[(0, TUESDAY, "a", 1, 5.0), (1, MONDAY, "b", 1, 5.0)],
    )
    late_prices = [
        (2, MONDAY, "a", 1, 9.0),
        (3, MONDAY, "b", 1, 6.0),
        (4, TUESDAY, "b", 1, None),
        (5, MONDAY, "c", 1, 0.0),
    ]
    result_df = deliver(live.stream_last_price, price_history=late_prices)
    assert_same_rows(
        result_df,
        [("a", 1, TUESDAY, 5.0), ("b", 1, MONDAY, 6.0), ("c", 1, MONDAY, 0.0)],
    )


def test_micro_batch_updates_only_affected_forecasts(spark, deliver, tmp_path):
    requests = [
        (1, "a", 1, "1.10.2024"),
        (2, "a", 1, None),
        (3, "b", 1, "1.10.2024"),
        (4, None, 1, "1.10.2024"),
    ]
    data_dir = write_tables(tmp_path / "data", forecast_requests=requests)
    initial_sales = sales(
        ("2024-09-02", "a", 1, 2.0, 1.0),
        ("2024-09-02", "b", 1, 2.0, 1.0),
        ("2023-11-30", "a", 1, 50.0, 1.0),
    )
    deliver(
        live.stream_baseline_refresh,
        data_dir,
        offline_sales=initial_sales,
        online_sales=[],
    )
    result_df = deliver(
        live.stream_baseline_refresh,
        data_dir,
        online_sales=sales(("2024-01-05", "b", 1, -6.0, 1.0)),
    )
    assert_same_rows(result_df, [(1, 2.0, 1), (2, 2.0, 1), (3, -2.0, 2), (4, 0.0, 0)])
    latest_version_dir = max((tmp_path / "out" / "live_forecast").iterdir())
    assert_same_rows(
        spark.read.parquet(str(latest_version_dir)).select("row_id"), [(3,)]
    )


def test_baseline_refresh_handles_sales_without_forecast_requests(deliver, empty_dir):
    sales_rows = sales(("2024-09-02", "a", 1, 2.0, 1.0))
    for _ in range(2):
        assert deliver(
            live.stream_baseline_refresh,
            empty_dir,
            offline_sales=sales_rows,
            online_sales=[],
        ).isEmpty()


def test_request_monitor_deduplicates_across_restarts(deliver):
    api_request = (1, datetime(2024, 9, 24, 8, 59, 59, tzinfo=UTC), "{}")
    deliver(
        live.stream_request_monitor,
        api_requests=[api_request, (2, datetime(2024, 9, 30, 9, tzinfo=UTC), None)],
    )
    result_df = deliver(
        live.stream_request_monitor,
        api_requests=[api_request, (3, api_request[1], "oops"), (4, None, "{}")],
    )
    assert_same_rows(
        result_df.selectExpr("hour(hour_start)", "calls", "rejected", "failed"),
        [(8, 2, 1, 1), (9, 1, 0, 1)],
    )


def test_backfill_resumes_after_crash_and_is_idempotent(
    spark, awkward_dir, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        crash_after_upsert(patch)
        live.stream_daily_rollup(spark, awkward_dir, output_dir=str(tmp_path))
    expected = as_tuples(run_reference_sql("stream_daily_rollup", awkward_dir))
    for _ in range(2):
        assert_same_rows(
            live.stream_daily_rollup(spark, awkward_dir, output_dir=str(tmp_path)),
            expected,
        )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_follow_mode_processes_files_as_they_arrive(spark, tmp_path):
    def wait_for_batch(batch_id: int) -> None:
        deadline = time.monotonic() + 120
        while not (
            tmp_path / "out" / "current_prices_checkpoint" / "commits" / str(batch_id)
        ).exists():
            assert job_thread.is_alive() and time.monotonic() < deadline
            time.sleep(0.1)

    results = []
    table_dir = tmp_path / "landing" / "price_history"
    table_dir.mkdir(parents=True)
    options = {
        "landing_dir": str(table_dir.parent),
        "output_dir": str(tmp_path / "out"),
        "follow": True,
    }
    job_thread = threading.Thread(
        target=lambda: results.append(live.stream_last_price(spark, "", **options))
    )
    job_thread.start()
    try:
        for batch_id, day in enumerate((MONDAY, TUESDAY)):
            write_rows(
                table_dir / "_partial", "price_history", [(batch_id, day, "a", 1, 5.0)]
            )
            (table_dir / "_partial").rename(table_dir / f"{batch_id}.parquet")
            wait_for_batch(batch_id)
    finally:
        for query in spark.streams.active:
            query.stop()
        job_thread.join()
    assert_same_rows(results[0], [("a", 1, TUESDAY, 5.0)])


def test_merge_recomputes_medians_and_is_idempotent(spark, tmp_path, monkeypatch):
    def make_batch_df(*rows):
        return create_small_df(spark, sales(*rows), OFFLINE_SALES.ddl)

    table = DailySalesTable(spark, str(tmp_path))
    table.merge(
        make_batch_df(
            *[("2024-01-05", "a", 1, 1.0, 2.0)] * 3, ("2024-01-05", "b", 1, 1.0, 7.0)
        ),
        0,
    )
    late_sales = [("2024-01-05", "a", 1, 1.0, 9.0)] * 2
    batch_df = make_batch_df(
        *late_sales, ("2024-09-02", "a", 1, None, None), (None, "a", 1, 1.0, 1.0)
    )
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(KeyedTable, "upsert")
        table.merge(batch_df, 1)
    expected = [
        (LONG_AGO, 1, "a", 5.0, 2.0, "updated"),
        (LONG_AGO, 1, "b", 1.0, 7.0, "kept"),
    ]
    for _ in range(2):
        table.merge(batch_df, 1)
        assert_same_rows(
            table.read(1), [*expected, (MONDAY, 1, "a", 0.0, None, "inserted")]
        )


def test_incremental_merges_match_full_rebuild(spark, tmp_path, monkeypatch):
    tables = make_edge_case_tables()
    output_dir = str(tmp_path / "out")

    def write_partial_sales(fraction: float) -> str:
        partial_tables = {
            name: rows[: int(fraction * len(rows))]
            for name, rows in tables.items()
            if name.endswith("_sales")
        }
        return write_tables(tmp_path / str(fraction), **partial_tables)

    def run_merge(data_dir: str) -> list:
        return live.daily_rollup_merge(spark, data_dir, output_dir=output_dir).collect()

    run_merge(write_partial_sales(0.6))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        crash_after_upsert(patch)
        run_merge(write_partial_sales(0.8))
    before = run_merge(write_partial_sales(0.8))
    after = run_merge(write_partial_sales(1))
    rebuilt = as_tuples(run_reference_sql("daily_rollup", write_partial_sales(1)))
    assert_same_rows([row[:5] for row in after], [row[:5] for row in rebuilt])
    new_keys = {row[:3] for row in after} - {row[:3] for row in before}
    assert new_keys and new_keys == {
        row[:3] for row in after if row.action == "inserted"
    }
    files = set((tmp_path / "out").rglob("*"))
    assert_same_rows(run_merge(write_partial_sales(1)), after)
    assert set((tmp_path / "out").rglob("*")) == files


def test_merge_reads_and_writes_only_affected_month_partitions(spark, tmp_path):
    def make_batch_df(*days: str):
        return create_small_df(
            spark, sales(*((day, "a", 1, 1.0, 2.0) for day in days)), OFFLINE_SALES.ddl
        )

    table = DailySalesTable(spark, str(tmp_path), max_changes=1)
    table.merge(make_batch_df("2024-01-05", "2024-09-02"), 0)
    january_files = {
        path: path.read_bytes() for path in tmp_path.rglob("*=2024-01*/*.parquet")
    }
    for path in january_files:
        path.write_bytes(b"corrupted for the test, so that any read fails")
    table.merge(make_batch_df("2024-09-02"), 1)
    assert (
        january_files
        and set(tmp_path.rglob("*=2024-01*/*.parquet")) == set(january_files)
        and any(tmp_path.rglob("_SNAPSHOT"))
    )
    for path, content in january_files.items():
        path.write_bytes(content)
    assert_same_rows(
        table.read(1),
        [(LONG_AGO, 1, "a", 1.0, 2.0, "kept"), (MONDAY, 1, "a", 2.0, 2.0, "updated")],
    )
