"""CSV readers and writers for table exports, semicolon-delimited requests and forecasts."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, struct, to_csv, when
from pyspark.sql.types import StringType, StructField, StructType

from shelfcast.functions.dates import parse_iso_date
from shelfcast.functions.reshape import alias_columns
from shelfcast.sources.schemas import INDEX_COLUMN, TableSchema
from shelfcast.sources.versions import latest_version
from shelfcast.sources.workspace import materialize

# Strings that represent null in table exports.
NULL_MARKERS = ("", "NA", "NaN", "null")

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_NUMBER_PATTERN = r"\A[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?\z"

# Use a header row, escape quotes by doubling them, and preserve whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Holds the raw text of a record with too few or too many fields.
CORRUPT_RECORD_COLUMN = "_ragged_line"


class ParsedTable(NamedTuple):
    """Result of applying a schema to raw CSV data.

    ``rows`` holds all records, with unparseable values as null. ``readable`` holds only the valid
    records, and ``unreadable`` holds the text and error reason of the malformed ones.
    """

    rows: DataFrame
    readable: DataFrame
    unreadable: DataFrame


def parse_field(raw_col: Column, data_type: str) -> Column:
    """Strictly parse a string column as ``data_type``, returning null for invalid values."""
    if data_type == "date":
        return parse_iso_date(raw_col)
    if data_type == "bigint":
        return when(raw_col.rlike(_INTEGER_PATTERN), raw_col.try_cast(data_type))
    if data_type == "double":
        number = raw_col.try_cast(data_type)
        return when(
            raw_col.rlike(_NUMBER_PATTERN) & (F.abs(number) < float("inf")), number
        )
    return raw_col.try_cast(data_type)


def read_raw_csv(
    spark: SparkSession, path: str, separator: str = ",", multiline: bool = False
) -> DataFrame:
    """Read a CSV file, directory or published job output as string columns, plus ``CORRUPT_RECORD_COLUMN``.

    The schema is never inferred, because item ids such as ``00000047e007`` look like numbers. Files
    with mismatched headers fail the read instead of being matched by position. ``multiline`` allows
    line breaks inside quoted fields, but limits parallelism to one task per file.
    """
    reader = spark.read.options(
        **_CSV_OPTIONS, sep=separator, multiLine=multiline, enforceSchema=False
    )
    resolved_path = latest_version(spark, path) or path
    # Spark names an unnamed index column ``_c0``, which would then fail header validation in every file.
    column_names = [
        "" if name == "_c0" else name for name in reader.csv(resolved_path).columns
    ]
    schema = StructType(
        [
            StructField(name, StringType())
            for name in (*column_names, CORRUPT_RECORD_COLUMN)
        ]
    )
    # Disable column pruning: Spark only checks the field count when it parses every column.
    return (
        reader.options(
            columnNameOfCorruptRecord=CORRUPT_RECORD_COLUMN, columnPruning=False
        )
        .schema(schema)
        .csv(resolved_path)
    )


def read_raw_indexed_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a table export as strings, renaming its first column (the row index) to ``INDEX_COLUMN``."""
    raw_df = read_raw_csv(spark, path)
    return raw_df.toDF(INDEX_COLUMN, *raw_df.columns[1:])


def apply_schema(
    raw_df: DataFrame, schema: TableSchema, null_markers: Sequence[str] = NULL_MARKERS
) -> ParsedTable:
    """Cast raw CSV columns to their declared types by name, and record the first error in each record.

    The input is read and parsed once, into an intermediate table that keeps raw text only for malformed records.
    """
    raw_cols = {
        name: when(~raw_df[name].isin(*null_markers), raw_df[name])
        for name in schema.types
        if name in raw_df.columns
    }
    temp_names = {name: f"_typed_{position}" for position, name in enumerate(raw_cols)}
    parsed_df = raw_df.withColumns(
        {
            temp_names[name]: parse_field(value, schema.types[name])
            for name, value in raw_cols.items()
        }
    )
    reason = when(isnotnull(CORRUPT_RECORD_COLUMN), "wrong number of fields")
    for name, value in raw_cols.items():
        reason = reason.when(
            isnull(temp_names[name]) & value.isNotNull(), f"unreadable {name}"
        )
    raw_fields = struct(
        *(
            raw_df[position].alias(str(position))
            for position in range(len(raw_df.columns) - 1)
        )
    )
    malformed_fields = when(reason.isNotNull(), raw_fields).alias("fields")
    materialized_df = materialize(
        parsed_df.select(
            *temp_names.values(),
            reason.alias("reason"),
            CORRUPT_RECORD_COLUMN,
            malformed_fields,
        )
    )
    typed_cols = [col(temp_name).alias(name) for name, temp_name in temp_names.items()]
    raw_line = coalesce(CORRUPT_RECORD_COLUMN, to_csv("fields", _CSV_OPTIONS))
    return ParsedTable(
        schema.conform(materialized_df.select(*typed_cols)),
        schema.conform(materialized_df.filter(isnull("reason")).select(*typed_cols)),
        materialized_df.filter(isnotnull("reason")).select(
            raw_line.alias("text"), "reason"
        ),
    )


def write_csv(df: DataFrame, path: str, separator: str = ",") -> None:
    """Write a DataFrame to a new directory, as one CSV file with a header per partition."""
    df.write.options(**_CSV_OPTIONS, sep=separator).csv(path)


def read_output_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the output of ``write_csv``, failing on any header or value that does not match the schema."""
    return (
        spark.read.options(**_CSV_OPTIONS, enforceSchema=False, mode="FAILFAST")
        .schema(schema)
        .csv(path)
    )
