"""Shared training, tuning and scoring steps for the tree model jobs."""

from collections.abc import Sequence
from dataclasses import asdict
from functools import cached_property
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, lit

from shelfcast.conventions import PRODUCT_COLUMNS, STORE_COLUMNS
from shelfcast.functions.dates import date_parts
from shelfcast.functions.metrics import Metric, r2, rmse, scores
from shelfcast.models.features import BASIC_FEATURES
from shelfcast.models.learners import Forest
from shelfcast.models.serving import forecast_requests, with_serving_features
from shelfcast.models.trees import TreeModel
from shelfcast.models.tuning import Search, search_forests
from shelfcast.operators.enrichment import enrich_with_dimensions, parse_request_dates
from shelfcast.operators.prices import PriceBook
from shelfcast.operators.rollups import daily_rollup
from shelfcast.operators.splits import TEST, TRAIN, VALIDATION, filter_split
from shelfcast.reporting import collect_metrics, log_metrics
from shelfcast.sources.dataset import Dataset
from shelfcast.sources.outputs import JobOutput
from shelfcast.sources.schemas import PRICE_HISTORY, PRODUCT_CATALOG
from shelfcast.sources.workspace import materialize, create_small_df

# Category for rows with no match in the item or store dimension, as opposed to a match with a null name.
UNMATCHED_LABEL = "unknown"

# Default hyperparameter grid for random forest tuning.
TREES = (100, 150)
MAX_DEPTHS = (10, 15)
MIN_SPLITS = (5, 10)


class ModelInputs(Dataset):
    """Input tables plus the derived data used for training and scoring, each computed once."""

    @cached_property
    def daily(self) -> DataFrame:
        """Daily rollup with date parts, the median price as ``price_base`` and the mean as ``price_mean``."""
        daily_df = daily_rollup(self.history, avg("price_base").alias("price_mean"))
        return materialize(daily_df).withColumns(date_parts())

    @cached_property
    def daily_at_mean_price(self) -> DataFrame:
        """Daily rollup with the mean price as ``price_base``."""
        return self.daily.withColumn("price_base", col("price_mean"))

    @cached_property
    def price_book(self) -> PriceBook:
        """Price lookup for scoring requests. Falls back to sales data if the catalog or price history is missing."""
        return PriceBook.build(
            self.daily,
            self.table_or_empty(PRODUCT_CATALOG),
            self.table_or_empty(PRICE_HISTORY),
        )

    @cached_property
    def priced_requests(self) -> DataFrame:
        """Requests with an imputed ``price`` and the same feature columns as the daily rollup."""
        return with_serving_features(
            self.price_book.impute(parse_request_dates(self.requests))
        )

    def enriched(self, df: DataFrame) -> DataFrame:
        """Add date parts and non-null product and store categories."""
        return enrich_with_dimensions(df, self.catalog, self.stores).fillna(
            UNMATCHED_LABEL, [*PRODUCT_COLUMNS, *STORE_COLUMNS]
        )


def report_holdout_metrics(title: str, scored_df: DataFrame) -> dict[str, float | None]:
    """Log and return RMSE and R-squared for each holdout split, with keys such as ``validation_rmse``."""
    by_split = (
        scored_df.filter(col("split") != TRAIN)
        .groupBy("split")
        .agg(*scores(rmse, r2))
        .collect()
    )
    metrics = {
        f"{row.split}_{name}": row[name]
        for row in sorted(by_split, reverse=True)
        for name in ("rmse", "r2")
    }
    log_metrics(title, **metrics)
    return metrics


def with_mean_baseline(df: DataFrame, output_col: str = "prediction") -> DataFrame:
    """Add the mean training quantity as a constant baseline prediction."""
    mean = collect_metrics(filter_split(df, TRAIN), mean=avg("quantity"))["mean"]
    return df.withColumn(output_col, lit(mean).cast("double"))


def publish_priced_forecast(
    inputs: ModelInputs, model: TreeModel, output: JobOutput
) -> DataFrame:
    """Score all requests at their imputed prices, publish the forecast, and return it with the prices."""
    forecast_df = materialize(
        forecast_requests(inputs.priced_requests, model).select(
            "row_id", "price", "quantity"
        )
    )
    output.write_forecast(forecast_df)
    return forecast_df


def tune_forest(
    df: DataFrame,
    grid_axes: Sequence[Sequence[int]],
    features_per_split: str,
    folds: int,
    seed: int,
    metric: Metric,
) -> Search[Forest]:
    """Cross-validate a grid of tree counts, depths and split sizes on the train split, and log each score."""
    grid = [
        Forest(*params, features_per_split=features_per_split, seed=seed)
        for params in product(*grid_axes)
    ]
    search = search_forests(
        grid, filter_split(df, TRAIN), BASIC_FEATURES, folds, seed, metric
    )
    for candidate, score in search.scores.items():
        log_metrics("forest candidate", **asdict(candidate), cv_error=score)
    return search


def summarize_search_results(
    search: Search, param_names: Sequence[str], df: DataFrame
) -> DataFrame:
    """Return each candidate's hyperparameters and CV score, plus holdout errors for the refitted best model."""
    model_metrics = report_holdout_metrics("tuned model", search.model.predict(df))
    baseline_metrics = report_holdout_metrics(
        "constant forecast", with_mean_baseline(df)
    )
    holdout_rmses = (
        model_metrics.get(f"{VALIDATION}_rmse"),
        model_metrics.get(f"{TEST}_rmse"),
        baseline_metrics.get(f"{VALIDATION}_rmse"),
    )
    records = []
    for candidate, score in search.scores.items():
        result_fields = (
            (True, *holdout_rmses)
            if candidate == search.best
            else (False, None, None, None)
        )
        records.append(
            (*(getattr(candidate, name) for name in param_names), score, *result_fields)
        )
    metrics_ddl = "cv_rmse double, is_best boolean, validation_rmse double, test_rmse double, baseline_rmse double"
    return create_small_df(
        df.sparkSession,
        records,
        "".join(f"{name} int, " for name in param_names) + metrics_ddl,
    )
