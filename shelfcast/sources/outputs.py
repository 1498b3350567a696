"""Writers for versioned job outputs."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from shelfcast.errors import DataCheckError
from shelfcast.functions.numbers import row_count
from shelfcast.reporting import log_metrics, log_warning, observe_metrics
from shelfcast.sources.csv_files import (
    CORRUPT_RECORD_COLUMN,
    read_output_csv,
    read_raw_csv,
    write_csv,
)
from shelfcast.sources.schemas import FORECAST
from shelfcast.sources.versions import latest_version, publish
from shelfcast.sources.workspace import new_shared_path


class JobOutput:
    """Publishes named outputs to ``FOLDER/NAME/VERSION``. ``folder`` defaults to a new shared directory.

    Writers that return a DataFrame read it back from storage, so reusing it does not trigger recomputation.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder or new_shared_path(spark, "output")

    def location(self, name: str) -> str:
        """Return the directory that holds all versions of the named output."""
        return f"{self.folder}/{name}"

    def write_table(
        self,
        name: str,
        df: DataFrame,
        validate: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame:
        """Publish a DataFrame as Parquet. Nothing is published if ``validate`` raises on the written data."""
        with publish(self.spark, self.location(name)) as folder:
            df.write.parquet(folder)
            written_df = self.spark.read.schema(df.schema).parquet(folder)
            if validate:
                validate(written_df)
        log_metrics(f"{name} written", path=folder)
        return written_df

    def read_table(self, name: str) -> DataFrame:
        """Read the latest published version of the named Parquet table."""
        folder = latest_version(self.spark, self.location(name))
        if folder is None:
            raise FileNotFoundError(
                f"No table has been published at {self.location(name)}"
            )
        return self.spark.read.parquet(folder)

    def write_csv(self, name: str, df: DataFrame) -> None:
        """Publish a DataFrame as comma-delimited CSV with a header."""
        df, observation = observe_metrics(df, rows=row_count())
        with publish(self.spark, self.location(name)) as folder:
            write_csv(df, folder)
        log_metrics(f"{name} written", **observation.get, path=folder)

    def quarantine(self, table_name: str, malformed_df: DataFrame) -> None:
        """Publish malformed records as ``unreadable_TABLE``, log counts by reason, and warn if there are any."""
        name = f"unreadable_{table_name}"
        counts = dict(
            self.write_table(name, malformed_df).groupBy("reason").count().collect()
        )
        log_metrics(name, **counts)
        if counts:
            log_warning(
                "unreadable lines",
                table=table_name,
                lines=sum(counts.values()),
                path=self.location(name),
            )

    def write_json_lines(self, name: str, df: DataFrame) -> DataFrame:
        """Publish a DataFrame as JSON Lines."""
        with publish(self.spark, self.location(name)) as folder:
            df.write.json(folder)
        log_metrics(f"{name} written", path=folder)
        return self.spark.read.schema(df.schema).json(folder)

    def write_forecast(
        self,
        forecast_df: DataFrame,
        name: str = "forecast",
        ordered: bool = False,
        verify: bool = False,
    ) -> DataFrame:
        """Publish ``row_id,quantity`` as comma-delimited CSV.

        With ``ordered``, rows are globally sorted by row id across the files in filename order. With
        ``verify``, the files are read back and published only if the row count and columns match.
        """
        df = forecast_df.select(*FORECAST.types)
        if ordered:
            # The secondary sort key lets duplicates of a row id spread across several files, avoiding skew.
            df = df.orderBy("row_id", spark_partition_id())
        df, observation = observe_metrics(df, rows=row_count())
        with publish(self.spark, self.location(name)) as folder:
            write_csv(df, folder)
            if verify:
                verify_csv_output(
                    self.spark, folder, list(FORECAST.types), observation.get["rows"]
                )
        log_metrics(f"{name} written", **observation.get, path=folder)
        return read_output_csv(self.spark, folder, FORECAST.ddl)


def verify_csv_output(
    spark: SparkSession, folder: str, expected_columns: list[str], expected_count: int
) -> None:
    """Read CSV output back, log its row count and columns, and raise ``DataCheckError`` on a mismatch."""
    written_df = read_raw_csv(spark, folder).drop(CORRUPT_RECORD_COLUMN)
    actual_count = written_df.count()
    log_metrics("file read back", rows=actual_count, columns=written_df.columns)
    if (actual_count, written_df.columns) != (expected_count, expected_columns):
        raise DataCheckError(
            f"{folder} holds {actual_count} rows of {written_df.columns}, not {expected_count} of {expected_columns}"
        )
