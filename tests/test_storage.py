"""Test job output publishing, keyed table upserts and the shared working directory."""

from types import SimpleNamespace

import pytest
from pyspark.sql.types import StructType

from shelfcast.errors import DataCheckError
from shelfcast.sources.keyed_table import KeyedTable
from shelfcast.sources.outputs import JobOutput, verify_csv_output
from shelfcast.sources.versions import latest_version
from shelfcast.sources.workspace import materialize, get_shared_dir, create_small_df
from tests.support import assert_same_rows, read_published_forecast

KEY_VALUE_SCHEMA = "key string, value double"


def test_rerun_overwrites_table_unless_validation_fails(spark, tmp_path):
    def fail_validation(_):
        raise DataCheckError("no")

    (tmp_path / "numbers").mkdir()
    (tmp_path / "numbers" / "notes.txt").write_text("kept")
    output = JobOutput(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        output.read_table("numbers")
    output.write_table("numbers", spark.range(1))
    output.write_table("numbers", spark.range(2))
    with pytest.raises(DataCheckError):
        output.write_table("numbers", spark.range(3), fail_validation)
    assert output.read_table("numbers").count() == 2
    output.write_table("numbers", spark.range(4))
    assert output.read_table("numbers").count() == 4
    assert (tmp_path / "numbers" / "notes.txt").read_text() == "kept"


def test_forecast_csv_round_trips_exactly_in_numeric_order(spark, tmp_path, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [(i * 37 % 101, 1 / (i + 3) ** 5) for i in range(101)] + [
        (200, None),
        (None, None),
    ]
    forecast_df = create_small_df(spark, rows, "row_id bigint, quantity double")
    stored_df = JobOutput(spark, str(tmp_path)).write_forecast(
        forecast_df, ordered=True, verify=True
    )
    assert set(stored_df.collect()) == set(rows)
    assert read_published_forecast(tmp_path) == [rows[-1], *sorted(rows[:-1])]
    with pytest.raises(DataCheckError, match="holds 103 rows"):
        verify_csv_output(
            spark,
            latest_version(spark, f"{tmp_path}/forecast"),
            ["row_id", "quantity"],
            104,
        )


def test_upserts_keep_latest_row_per_key_across_compaction(spark, tmp_path):
    table = KeyedTable(
        spark,
        str(tmp_path),
        StructType.fromDDL(KEY_VALUE_SCHEMA),
        ["key"],
        max_changes=2,
    )
    assert table.is_new() and table.read().isEmpty()
    expected = {}
    for changes in (
        {"a": 1.0, "b": 2.0},
        {"a": None},
        {"c": 3.0},
        {},
        {"b": 5.0},
        {"b": 5.0},
    ):
        table.upsert(create_small_df(spark, changes.items(), KEY_VALUE_SCHEMA))
        expected |= changes
        assert_same_rows(table.read(), expected.items())
    assert len({file.rpartition("/")[0] for file in table.read().inputFiles()}) <= 2


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), StructType.fromDDL(KEY_VALUE_SCHEMA), ["key"]
    )
    table.upsert(create_small_df(spark, [("a", 1.0)], KEY_VALUE_SCHEMA))
    with pytest.raises(Exception, match="lost"):
        table.upsert(
            spark.range(2).selectExpr(
                "'a' AS key", "if(id = 0, 9D, raise_error('lost')) AS value"
            )
        )
    assert_same_rows(table.read(), [("a", 1.0)])


def test_materialize_writes_to_shared_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        get_shared_dir(spark).removeprefix("file:") in file for file in files
    )


def test_shared_dir_must_be_configured_on_cluster():
    def make_fake_session(conf: dict) -> SimpleNamespace:
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_shared_dir(make_fake_session({"spark.checkpoint.dir": "hdfs:///shared"}))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_fake_session({}))
