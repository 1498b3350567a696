"""Exceptions that fail a job."""

from collections.abc import Sequence


class MissingColumnsError(ValueError):
    """Raised when an input table is missing required columns."""

    def __init__(self, table: str, columns: Sequence[str]):
        super().__init__(f"{table} lacks required columns: {', '.join(columns)}")
        self.table = table
        self.columns = list(columns)


class DataCheckError(ValueError):
    """Raised when a job's output fails a data quality check."""
