"""Shared fixtures for the Spark session and test datasets."""

import logging
import os
from collections import defaultdict

import pytest

from shelfcast.reporting import logger
from shelfcast.session import build_session
from tests.tables import make_edge_case_tables, make_synthetic_tables, write_tables


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("shelfcast tests", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Path to the smallest provided dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Path to a provided dataset with enough long series to measure accuracy."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Path to small edge-case tables with nulls, NaN, duplicates and near-matching IDs."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def planted_dir(tmp_path_factory) -> str:
    """Path to synthetic tables whose quantities follow a known pattern."""
    return write_tables(tmp_path_factory.mktemp("planted"), **make_synthetic_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Path to a dataset in which every table is empty."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def reports():
    """Capture the metrics that jobs log during the test, keyed by title."""
    metrics = defaultdict(dict)

    class MetricsHandler(logging.Handler):
        def emit(self, record):
            metrics[record.title].update(record.figures)

    handler = MetricsHandler()
    original_level = logger.level
    logger.addHandler(handler)
    logger.setLevel(logging.INFO)
    yield metrics
    logger.removeHandler(handler)
    logger.setLevel(original_level)


@pytest.fixture
def configure(spark):
    """Provide a function that overrides Spark config for the duration of the test."""
    original_conf = {}

    def set_conf(overrides: dict) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.unset(key)
        if value is not None:
            spark.conf.set(key, value)
