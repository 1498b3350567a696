"""Fixtures for the corpus operators."""

import pytest


@pytest.fixture
def without_broadcasts(configure, monkeypatch) -> None:
    """Disable broadcast joins so small tables use the same shuffle joins as a large corpus."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr("shelfcast.operators.joins.MAX_BROADCAST_ROWS", -1)
