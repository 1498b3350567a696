"""Ingest sales exports: complete CSV files, each with its own header, stored in a string column.

Spark's CSV reader applies one header to all files in a read. These files differ in their columns and
column order, so each line is mapped to its own file's header using array expressions.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_position,
    array_remove,
    coalesce,
    col,
    concat,
    explode,
    floor,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    regexp_extract_all,
    replace,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    when,
)

from shelfcast.functions.reshape import alias_columns
from shelfcast.sources.csv_files import NULL_MARKERS, parse_field
from shelfcast.sources.schemas import (
    INDEX_COLUMN,
    OFFLINE_SALES,
    REQUIRED_SALES_COLUMNS,
)
from shelfcast.sources.versions import publish, list_published_versions

_COLUMN_TYPES = {
    name: dtype for name, dtype in OFFLINE_SALES.types.items() if name != INDEX_COLUMN
}

# Matches one field and its trailing comma. The field is either quoted (inner quotes doubled) or unquoted.
_FIELD_PATTERN = r'\G("(?:[^"]++|"")*+"|[^,]*+),'
_QUOTED_FIELD_PATTERN = r'\A"(?:[^"]++|"")*+"\z'


def validate_headers(files_df: DataFrame) -> DataFrame:
    """Split each file into ``header`` and data ``lines``, and set ``accepted`` if no required column is missing."""
    lines = array_remove(split(coalesce("content", lit("")), r"\r?\n"), "")
    split_df = files_df.select("file_id", "channel", lines.alias("lines"))
    with_header_df = split_df.withColumns(
        {
            "header": _split_data_fields(coalesce(get("lines", 0), lit(""))),
            "lines": _drop_first_element(col("lines")),
        }
    )
    missing_columns = array_except(lit(list(REQUIRED_SALES_COLUMNS)), "header")
    return with_header_df.withColumns(
        {
            "accepted": size(missing_columns) == 0,
            "missing_columns": missing_columns,
            "data_lines": size("lines").cast("bigint"),
        }
    )


def get_file_statuses(validated_df: DataFrame) -> DataFrame:
    """Return the validation status of each distinct file, without its content."""
    return validated_df.select(
        "file_id", "accepted", "missing_columns", "data_lines"
    ).dropDuplicates(["file_id"])


def deduplicate_and_chunk(validated_df: DataFrame, lines_per_chunk: int) -> DataFrame:
    """Deduplicate files and split their ``lines`` into numbered chunks.

    Chunking lets the deduplication shuffle also distribute a very large file across many tasks.
    """
    chunks_df = validated_df.withColumn(
        "chunk", explode(sequence(lit(0), floor(col("data_lines") / lines_per_chunk)))
    )
    chunk_slice = F.slice(
        "lines", (col("chunk") * lines_per_chunk + 1).cast("int"), lines_per_chunk
    )
    return chunks_df.withColumn("lines", chunk_slice).dropDuplicates(
        ["file_id", "chunk"]
    )


def parse_lines(validated_df: DataFrame) -> DataFrame:
    """Parse each data line of the accepted files into a typed row, setting ``reason`` for malformed lines."""
    positions = {
        name: array_position("header", name).cast("int") - 1 for name in _COLUMN_TYPES
    }
    lines_df = (
        validated_df.filter("accepted")
        .select(
            "file_id",
            "channel",
            "lines",
            size("header").alias("width"),
            *alias_columns(positions),
        )
        .withColumn("text", explode("lines"))
        .withColumn("fields", _split_data_fields(col("text")))
    )
    fields = {name: get("fields", col(name)) for name in _COLUMN_TYPES}
    raw_values = {
        name: when(~field.isin(*NULL_MARKERS), field) for name, field in fields.items()
    }
    lines_df = lines_df.withColumn("raw", struct(*alias_columns(raw_values)))
    lines_df = lines_df.withColumns(
        {
            name: parse_field(col("raw")[name], dtype)
            for name, dtype in _COLUMN_TYPES.items()
        }
    )

    reason = when(size("fields") != col("width"), "wrong number of fields")
    for name in _COLUMN_TYPES:
        reason = reason.when(
            col("raw")[name].isNotNull() & isnull(name), f"unreadable {name}"
        )
    return lines_df.select(
        "file_id", "channel", *_COLUMN_TYPES, "text", reason.alias("reason")
    )


class SalesExportTable:
    """Sales table built from CSV exports, with quarantined lines and a log of processed files.

    Each load commits its lines and file statuses as a single version, so loads are atomic and
    reloading the same files is idempotent.
    """

    _FILES = "file_id bigint, accepted boolean, missing_columns array<string>, data_lines bigint"
    _LINES = (
        "file_id bigint, channel string, "
        + "".join(f"{name} {dtype}, " for name, dtype in _COLUMN_TYPES.items())
        + "text string, reason string"
    )

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    def load(self, files_df: DataFrame, lines_per_chunk: int = 1000) -> None:
        """Ingest the files that have not been processed by an earlier load."""
        validated_df = validate_headers(
            files_df.join(self.files(), "file_id", "left_anti")
        )
        parsed_df = parse_lines(deduplicate_and_chunk(validated_df, lines_per_chunk))
        lines_df = parsed_df.withColumn("text", when(isnotnull("reason"), col("text")))
        with publish(self.spark, self.location) as version_dir:
            lines_df.write.parquet(f"{version_dir}/lines")
            get_file_statuses(validated_df).write.parquet(f"{version_dir}/files")

    def files(self) -> DataFrame:
        """Return the status of every processed file, including the missing columns of rejected files."""
        return self._read("files", self._FILES)

    def sales(self) -> DataFrame:
        """Return the successfully parsed sales rows."""
        return (
            self._read("lines", self._LINES)
            .filter(isnull("reason"))
            .drop("text", "reason")
        )

    def quarantine(self) -> DataFrame:
        """Return the malformed lines of accepted files, each with its first parse error."""
        return (
            self._read("lines", self._LINES)
            .filter(isnotnull("reason"))
            .select("file_id", "text", "reason")
        )

    def _read(self, subdir: str, schema: str) -> DataFrame:
        paths = [
            f"{version_dir}/{subdir}"
            for version_dir in list_published_versions(self.spark, self.location)
        ]
        return self.spark.read.schema(schema).parquet(*paths)


def _split_data_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields, dropping the leading index field."""
    fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_PATTERN), 1)
    return transform(_drop_first_element(fields), _unquote)


def _unquote(field: Column) -> Column:
    inner = substring(field, 2, length(field) - 2)
    return when(
        field.rlike(_QUOTED_FIELD_PATTERN), replace(inner, lit('""'), lit('"'))
    ).otherwise(field)


def _drop_first_element(values: Column) -> Column:
    return F.filter(values, lambda _, index: index > 0)
