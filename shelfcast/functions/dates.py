"""Date parsing and calendar expressions."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_format,
    dayofmonth,
    lit,
    regexp_replace,
    trunc,
    weekday,
    when,
)

DATE_PARTS = ("year", "month", "day", "day_of_week")

# Meteorological seasons, each three months long, starting with December.
SEASONS = ("winter", "spring", "summer", "autumn")

_DAY_FIRST_DATE_PATTERN = r"\A([0-9]{1,2})\.([0-9]{1,2})\.((?!0000)[0-9]{4})\z"
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_dmy_date(text: Column) -> Column:
    """Parse a day-first date such as ``7.10.2024`` or ``07.10.2024``; return null for any other input."""
    return when(
        text.rlike(_DAY_FIRST_DATE_PATTERN),
        regexp_replace(text, _DAY_FIRST_DATE_PATTERN, "$3-$2-$1").try_cast("date"),
    )


def parse_iso_date(text: Column) -> Column:
    """Parse an ISO date such as ``2024-10-07``; return null for any other input."""
    return when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def format_iso_date(date_col: Column) -> Column:
    """Format a date as ``yyyy-MM-dd``."""
    return date_col.cast("string")


def date_parts(*parts: str, column: str = "date") -> dict[str, Column]:
    """Extract the given parts of a date column, or all four by default. ``day_of_week`` is 0 on Monday."""
    extractors = {
        "year": F.year,
        "month": F.month,
        "day": dayofmonth,
        "day_of_week": weekday,
    }
    return {part: extractors[part](column) for part in parts or DATE_PARTS}


def is_weekend(date_col: Column | str) -> Column:
    """Return true for Saturdays and Sundays."""
    return weekday(date_col) >= 5


def season(date_col: Column | str) -> Column:
    """Return the name of the meteorological season."""
    return lit(list(SEASONS))[(F.month(date_col) % 12 / 3).cast("int")]


def week_start(date_col: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return trunc(date_col, "week")


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def year_month(date_col: Column | str) -> Column:
    """Format a date as ``yyyy-MM``."""
    return date_format(date_col, "yyyy-MM")


def month_index(date_col: Column | str) -> Column:
    """Return a sequential month number, for window frames that span whole calendar months."""
    return F.year(date_col) * 12 + F.month(date_col)


def shift_month(base_date: date, months: int) -> date:
    """Add ``months`` to ``base_date`` and return the first day of the resulting month."""
    year, month = divmod(base_date.year * 12 + base_date.month - 1 + months, 12)
    return date(year, month + 1, 1)


def in_month(month: date, column: str = "date") -> Column:
    """Match dates in the given calendar month, using a range predicate that can be pushed down to file scans."""
    return (col(column) >= shift_month(month, 0)) & (
        col(column) < shift_month(month, 1)
    )
