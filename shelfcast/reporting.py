"""Helpers for collecting and logging job metrics, such as row counts and validation errors."""

import logging

from pyspark.sql import Column, DataFrame, Observation

logger = logging.getLogger("shelfcast")


def log_metrics(title: str, /, **figures: object) -> None:
    """Log metrics at INFO level. Handlers can read the raw values from ``record.title`` and ``record.figures``."""
    _log(logging.INFO, title, figures)


def log_warning(title: str, /, **figures: object) -> None:
    """Like ``log_metrics``, but at WARNING level."""
    _log(logging.WARNING, title, figures)


def collect_metrics(rows: DataFrame, /, **aggregates: Column) -> dict:
    """Eagerly compute the aggregates over all rows in a single pass and return them as a dict."""
    [figures] = rows.agg(
        *(column.alias(name) for name, column in aggregates.items())
    ).collect()
    return figures.asDict()


def observe_metrics(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, Observation]:
    """Attach an ``Observation`` that computes the aggregates during the next action, without an extra pass."""
    observation = Observation()
    aliased_cols = (column.alias(name) for name, column in aggregates.items())
    return rows.observe(observation, *aliased_cols), observation


def _log(level: int, title: str, figures: dict) -> None:
    message = ", ".join(f"{name}={value}" for name, value in figures.items())
    logger.log(
        level, "%s: %s", title, message, extra={"title": title, "figures": figures}
    )
