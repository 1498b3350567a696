"""Lazy loading of the input tables in a data directory."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfcast.reporting import log_metrics
from shelfcast.sources import schemas
from shelfcast.sources.csv_files import (
    CORRUPT_RECORD_COLUMN,
    apply_schema,
    read_raw_csv,
    read_raw_indexed_csv,
)
from shelfcast.sources.files import exists
from shelfcast.sources.outputs import JobOutput
from shelfcast.sources.schemas import TableSchema
from shelfcast.sources.versions import latest_version
from shelfcast.sources.workspace import create_small_df


def union_channels(offline_df: DataFrame, online_df: DataFrame) -> DataFrame:
    """Union both sales tables, keeping duplicates and adding ``channel`` as the first column."""
    offline_df = offline_df.select(lit("offline").alias("channel"), "*")
    online_df = online_df.select(lit("online").alias("channel"), "*")
    return offline_df.unionByName(online_df, allowMissingColumns=True)


def read_requests_csv(
    spark: SparkSession, path: str, output: JobOutput, multiline: bool = False
) -> DataFrame:
    """Read the semicolon-delimited forecast requests. Dates remain strings; only empty fields are read as null.

    Every request needs a forecast, so malformed records are quarantined but also kept, with nulls.
    """
    parsed = apply_schema(
        read_raw_csv(spark, path, ";", multiline),
        schemas.FORECAST_REQUESTS,
        null_markers=("",),
    )
    output.quarantine(schemas.FORECAST_REQUESTS.name, parsed.unreadable)
    return parsed.rows


class Dataset:
    """The input tables in a directory, each stored as a job output ``NAME``, ``NAME.parquet`` or ``NAME.csv``.

    Each table is loaded, and its required columns validated, on first access. ``requests_csv``
    (semicolon-delimited) and ``forecast_csv`` (comma-delimited) override the corresponding tables.

    CSV records with an unparseable value or the wrong number of fields are counted, written to
    ``quarantine_dir`` (a new shared directory by default) and dropped. Malformed request and forecast
    records are quarantined but also kept, with nulls, because each one must be forecast or audited.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        requests_csv: str | None = None,
        forecast_csv: str | None = None,
        quarantine_dir: str | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.quarantine_dir = quarantine_dir
        self._given_files = {
            schemas.FORECAST_REQUESTS.name: requests_csv,
            schemas.FORECAST.name: forecast_csv,
        }

    def table(self, schema: TableSchema, whole: bool = False) -> DataFrame:
        """Load a table's declared columns, typed and with NaN as null. ``whole`` also keeps undeclared columns."""
        csv_path = self._csv_path(schema)
        if csv_path is None:
            df = self.spark.read.parquet(self._parquet_path(schema))
            return (schema.widened(df) if whole else schema).conform(df)
        output = JobOutput(self.spark, self.quarantine_dir)
        is_forecast = schema is schemas.FORECAST
        if schema is schemas.FORECAST_REQUESTS:
            return read_requests_csv(self.spark, csv_path, output)
        raw_df = (
            read_raw_csv(self.spark, csv_path)
            if is_forecast
            else read_raw_indexed_csv(self.spark, csv_path)
        )
        parsed = apply_schema(
            raw_df,
            schema.widened(raw_df.drop(CORRUPT_RECORD_COLUMN)) if whole else schema,
        )
        output.quarantine(schema.name, parsed.unreadable)
        return parsed.rows if is_forecast else parsed.readable

    def table_or_empty(self, schema: TableSchema) -> DataFrame:
        """Like ``table``, but return an empty DataFrame if the table does not exist."""
        if self._csv_path(schema) or exists(self.spark, self._parquet_path(schema)):
            return self.table(schema)
        log_metrics("table absent", name=schema.name, folder=self.folder)
        return create_small_df(self.spark, [], schema.ddl)

    @cached_property
    def offline(self) -> DataFrame:
        """In-store sales."""
        return self.table(schemas.OFFLINE_SALES)

    @cached_property
    def online(self) -> DataFrame:
        """Online sales."""
        return self.table(schemas.ONLINE_SALES)

    @cached_property
    def history(self) -> DataFrame:
        """Sales history from both channels."""
        return union_channels(self.offline, self.online)

    @cached_property
    def catalog(self) -> DataFrame:
        """Product catalog, with one row per item."""
        return self.table(schemas.PRODUCT_CATALOG)

    @cached_property
    def stores(self) -> DataFrame:
        """Store dimension, with one row per store."""
        return self.table(schemas.STORES)

    @cached_property
    def prices(self) -> DataFrame:
        """Shelf price history."""
        return self.table(schemas.PRICE_HISTORY)

    @cached_property
    def discounts(self) -> DataFrame:
        """Discount history, with one row per offer, series and promotion day."""
        return self.table(schemas.DISCOUNTS_HISTORY)

    @cached_property
    def holidays(self) -> DataFrame:
        """Holidays that apply to all stores."""
        return self.table(schemas.HOLIDAYS)

    @cached_property
    def requests(self) -> DataFrame:
        """Forecast requests, with dates as unparsed day-first strings."""
        return self.table(schemas.FORECAST_REQUESTS)

    @cached_property
    def forecast(self) -> DataFrame:
        """An existing forecast to validate."""
        return self.table(schemas.FORECAST)

    def _parquet_path(self, schema: TableSchema) -> str:
        base_path = f"{self.folder}/{schema.name}"
        return latest_version(self.spark, base_path) or f"{base_path}.parquet"

    def _csv_path(self, schema: TableSchema) -> str | None:
        if override_path := self._given_files.get(schema.name):
            return override_path
        base_path = f"{self.folder}/{schema.name}"
        is_csv_only = not exists(self.spark, f"{base_path}.parquet") and exists(
            self.spark, f"{base_path}.csv"
        )
        return f"{base_path}.csv" if is_csv_only else None
