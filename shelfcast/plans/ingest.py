"""Jobs that ingest source files and raw API requests into typed DataFrames."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, isnotnull

from shelfcast.conventions import SERIES_KEYS
from shelfcast.functions.dates import date_parts, format_iso_date, parse_dmy_date
from shelfcast.operators.calls import distinct_calls, validate_calls
from shelfcast.operators.enrichment import parse_request_dates
from shelfcast.sources import schemas
from shelfcast.sources.dataset import Dataset, read_requests_csv
from shelfcast.sources.outputs import JobOutput
from shelfcast.sources.sales_exports import (
    SalesExportTable,
    validate_headers,
    get_file_statuses,
)


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the missing required columns and the line count of each sales CSV file."""
    files_df = Dataset(spark, data_dir).table(schemas.SALES_CSV_FILES)
    return get_file_statuses(validate_headers(files_df))


def sales_csv_load(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Load each sales CSV file exactly once into a typed table, and return the table.

    Files missing required columns are rejected entirely and listed in the ``rejected_files`` output.
    Malformed lines are quarantined (see ``SalesExportTable``). A rerun with the same
    ``output_dir`` loads only new files.
    """
    output = JobOutput(spark, output_dir)
    export_table = SalesExportTable(spark, output.location("loaded_sales"))
    export_table.load(Dataset(spark, data_dir).table(schemas.SALES_CSV_FILES))
    missing_columns = array_join("missing_columns", " ").alias("missing_columns")
    output.write_csv(
        "rejected_files",
        export_table.files()
        .filter(~col("accepted"))
        .select("file_id", missing_columns),
    )
    return export_table.sales()


def load_sales_tables(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Read both channels' comma-delimited exports, each with a leading index column, as typed sales history.

    Malformed lines are counted by reason and quarantined, with their raw text, in
    ``unreadable_offline_sales`` and ``unreadable_online_sales``.
    """
    return Dataset(spark, data_dir, quarantine_dir=output_dir).history


def load_requests_file(
    spark: SparkSession,
    path: str,
    *,
    output_dir: str | None = None,
    multiline: bool = False
) -> DataFrame:
    """Read a semicolon-delimited requests file, parse its day-first dates and derive date parts.

    Invalid dates do not fail the job: those rows are kept, flagged as invalid, and also written to the
    ``invalid_requests`` output.
    """
    output = JobOutput(spark, output_dir)
    requests_df = read_requests_csv(spark, path, output, multiline)
    report_invalid_dates(requests_df, output)
    return (
        parse_request_dates(requests_df)
        .select("row_id", *SERIES_KEYS, isnotnull("date").alias("is_valid"), "date")
        .withColumns(
            {
                "iso_date": format_iso_date(col("date")),
                **date_parts("year", "month", "day_of_week"),
            }
        )
    )


def api_request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each JSON scoring request, returning its status, message and, if accepted, typed fields."""
    api_requests_df = Dataset(spark, data_dir).table(schemas.API_REQUESTS)
    return validate_calls(
        distinct_calls(api_requests_df.select("request_id", "payload"))
    )


def report_invalid_dates(requests_df: DataFrame, output: JobOutput) -> None:
    """Write requests with a missing or invalid date, unmodified, to the ``invalid_requests`` output."""
    output.write_csv(
        "invalid_requests", requests_df.filter(parse_dmy_date(col("date")).isNull())
    )
