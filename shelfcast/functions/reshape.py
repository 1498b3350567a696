"""Expressions for aliasing columns and exploding rows."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, inline, lit, struct


def alias_columns(columns: Mapping[str, object]) -> list[Column]:
    """Alias each column or literal to its key in the mapping."""
    return [lit(value).alias(name) for name, value in columns.items()]


def explode_records(records: Iterable[Mapping[str, object]]) -> Column:
    """Generate one output row per record. All records must map the same field names to columns or literals."""
    return inline(array(*(struct(*alias_columns(record)) for record in records)))
