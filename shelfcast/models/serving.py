"""Scoring of forecast requests and JSON calls with a fitted tree model."""

import json
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, when

from shelfcast.concurrency import run_concurrently
from shelfcast.functions.dates import date_parts
from shelfcast.functions.numbers import coalesce_zero
from shelfcast.models.learners import Forest
from shelfcast.models.trees import TreeModel
from shelfcast.operators.calls import validate_calls, with_replies
from shelfcast.operators.enrichment import parse_request_dates
from shelfcast.operators.prices import PriceBook
from shelfcast.reporting import log_metrics
from shelfcast.sources.files import read_text, write_text
from shelfcast.sources.versions import latest_version, publish


def forecast_requests(
    requests_df: DataFrame, model: TreeModel, output_col: str = "quantity"
) -> DataFrame:
    """Add a forecast to requests that already have the model's features. It is null if the date is invalid."""
    return model.predict(requests_df, output_col).withColumn(
        output_col, when(isnotnull("date"), col(output_col))
    )


def with_serving_features(priced_df: DataFrame) -> DataFrame:
    """Derive ``price_base`` and the date features from ``price`` and ``date``. A null price defaults to 0."""
    return priced_df.withColumns({"price_base": coalesce_zero("price"), **date_parts()})


@dataclass(frozen=True)
class Release:
    """The scoring artifacts: a forest, its hyperparameters and prices. Predictions depend only on these and the request."""

    model: TreeModel
    settings: Forest
    prices: PriceBook

    def publish(self, location: str) -> None:
        """Save all artifacts as a single version, superseding any earlier release at the location."""
        spark = self.prices.by_item.sparkSession
        with publish(spark, location) as version_dir:
            artifacts = {
                f"{version_dir}/model": self.model,
                f"{version_dir}/prices": self.prices,
            }
            run_concurrently(spark, lambda path: artifacts[path].save(path), artifacts)
            write_text(
                spark, f"{version_dir}/settings.json", json.dumps(asdict(self.settings))
            )
        log_metrics("model saved", path=version_dir)

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> "Release":
        """Load the latest release published at the location."""
        version_dir = latest_version(spark, location)
        if version_dir is None:
            raise FileNotFoundError(
                f"No saved model at {location}; run forest_training_job first."
            )
        settings = Forest(
            **json.loads(read_text(spark, f"{version_dir}/settings.json"))
        )
        return cls(
            TreeModel.load(spark, f"{version_dir}/model"),
            settings,
            PriceBook.load(spark, f"{version_dir}/prices"),
        )

    def forecast(self, requests_df: DataFrame) -> DataFrame:
        """Add ``price`` and the forecast ``quantity`` to requests whose dates are day-first strings."""
        return forecast_requests(
            with_serving_features(self.prices.impute(parse_request_dates(requests_df))),
            self.model,
        )

    def answer(self, calls_df: DataFrame) -> DataFrame:
        """Return one response per call. A price supplied in the call takes precedence over the price book."""
        store_id = col("store_id").try_cast("bigint")
        requests_df = (
            validate_calls(calls_df)
            .withColumn(
                "store_id", when(store_id.cast("string") == col("store_id"), store_id)
            )
            .withColumnRenamed("price", "offered_price")
        )
        priced_df = self.prices.impute(requests_df).withColumn(
            "price", coalesce("offered_price", "price")
        )
        responses_df = with_replies(
            self.model.predict(with_serving_features(priced_df))
        )
        return responses_df.select(
            "request_id", "received_at", "status", "predicted_quantity", "response"
        )
