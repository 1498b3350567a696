"""Data quality checks for requests before scoring and for forecasts before submission."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    sort_array,
    when,
)

from shelfcast.conventions import DAILY_KEYS, SERIES_KEYS
from shelfcast.functions.numbers import (
    clip_lower,
    coalesce_false,
    row_count,
    sample_std,
)
from shelfcast.functions.reshape import explode_records
from shelfcast.operators.cleaning import impute_mean
from shelfcast.operators.joins import flag_matches, lookup_join
from shelfcast.operators.quantiles import QUARTILES, exact_quantiles
from shelfcast.operators.ranking import top_per_group
from shelfcast.operators.rollups import (
    aggregate_daily_quantities,
    filter_positive_quantity,
    drop_null_keys,
)
from shelfcast.reporting import collect_metrics
from shelfcast.sources.workspace import materialize

# Daily forecasts above this many units are reported as potential outliers.
LARGE_QUANTITY_THRESHOLD = 1000

COVERAGE_CHECKS = (
    "valid_date",
    "after_history",
    "leaks",
    "has_history",
    "in_catalog",
    "in_stores",
    "has_logged_price",
)


def finalize_forecast(forecast_df: DataFrame) -> DataFrame:
    """Clip negative quantities to 0, then impute nulls with the mean and flag them in ``was_filled``."""
    clipped_df = forecast_df.withColumns(
        {"was_filled": isnull("quantity"), "quantity": clip_lower(col("quantity"), 0.0)}
    )
    return impute_mean(clipped_df, "quantity")


def audit_forecast(forecast_df: DataFrame, requests_df: DataFrame) -> DataFrame:
    """Return ``metric``/``value`` rows with forecast statistics, anomaly counts and request column cardinalities."""
    quantity = col("quantity")
    quartiles = exact_quantiles(forecast_df, {"quantity": quantity}, QUARTILES)[
        "quantity"
    ]
    forecast_metrics = {
        "total_predictions": row_count(),
        "missing": count_if(quantity.isNull()),
        "count": count(quantity),
        "mean": avg(quantity),
        "std": sample_std(quantity),
        "min": F.min(quantity),
        **dict(zip(("p25", "p50", "p75"), map(lit, quartiles))),
        "max": F.max(quantity),
        "negative": count_if(quantity < 0),
        "zero": count_if(quantity == 0),
        f"above_{LARGE_QUANTITY_THRESHOLD}": count_if(
            quantity > LARGE_QUANTITY_THRESHOLD
        ),
    }
    request_metrics = {"total_requests": row_count()} | {
        f"distinct_{name}": count_distinct(name) for name in requests_df.columns
    }
    return _unpivot_metrics(forecast_df, forecast_metrics).unionByName(
        _unpivot_metrics(requests_df.replace("", None), request_metrics)
    )


def find_implausible_forecasts(
    forecast_df: DataFrame,
    requests_df: DataFrame,
    history_df: DataFrame,
    inactive_since: date,
    peak_factor: float,
) -> DataFrame:
    """Return forecasts that match a request and violate a ``rule``, with the series' peak quantity and last sale date."""
    series_stats_df = (
        filter_positive_quantity(aggregate_daily_quantities(history_df))
        .groupBy(*SERIES_KEYS)
        .agg(F.max("quantity").alias("peak_quantity"), F.max("date").alias("last_sale"))
    )
    quantity = col("quantity")
    is_inactive = col("last_sale") <= inactive_since
    violated_rule = (
        when(quantity < 0, "negative")
        .when(quantity > peak_factor * col("peak_quantity"), "above_peak")
        .when((quantity > 0) & is_inactive, "discontinued")
        .when((quantity == 0) & ~is_inactive, "zero_while_selling")
    )
    matched_df = requests_df.select("row_id", *SERIES_KEYS).join(forecast_df, "row_id")
    return (
        lookup_join(matched_df, series_stats_df, SERIES_KEYS)
        .withColumn("rule", violated_rule)
        .filter(isnotnull("rule"))
    )


def find_id_mismatches(forecast_df: DataFrame, expected_df: DataFrame) -> DataFrame:
    """Return each ``row_id`` present in only one input, with its ``kind``: 'missing' from the forecast, or 'extra'."""
    combined_df = forecast_df.select(
        "row_id", lit(True).alias("submitted")
    ).unionByName(expected_df.select("row_id", lit(False).alias("submitted")))
    kind = when(bool_and("submitted"), "extra").when(~bool_or("submitted"), "missing")
    return combined_df.groupBy("row_id").agg(kind.alias("kind")).dropna()


def reconcile_forecast(
    forecast_df: DataFrame, expected_df: DataFrame, max_examples: int = 5
) -> DataFrame:
    """Summarise ``find_id_mismatches`` by kind, with the ``id_count`` and the smallest IDs as ``first_ids``."""
    mismatches_df = materialize(find_id_mismatches(forecast_df, expected_df))
    examples_and_counts_df = top_per_group(
        mismatches_df, ["kind"], ["row_id"], max_examples
    ).unionByName(mismatches_df.groupBy("kind").count(), allowMissingColumns=True)

    def summarize_kind(kind: str) -> dict:
        matches_kind = col("kind") == kind
        return {
            "kind": kind,
            "id_count": coalesce(F.sum(when(matches_kind, col("count"))), lit(0)),
            "first_ids": sort_array(collect_list(when(matches_kind, col("row_id")))),
        }

    return examples_and_counts_df.select(
        explode_records(map(summarize_kind, ("missing", "extra")))
    )


def with_coverage_flags(
    requests_df: DataFrame,
    history_df: DataFrame,
    catalog_df: DataFrame,
    stores_df: DataFrame,
    price_log_df: DataFrame,
) -> DataFrame:
    """Add the ``COVERAGE_CHECKS`` flags to requests. Request dates must already be parsed."""
    sales_df = drop_null_keys(history_df)
    last_day = collect_metrics(sales_df, last=F.max("date"))["last"]
    has_valid_date = isnotnull("date")
    flagged_df = requests_df.withColumns(
        {
            "valid_date": has_valid_date,
            "after_history": (
                coalesce_false(col("date") > last_day) if last_day else has_valid_date
            ),
        }
    )
    lookups = {
        "leaks": (sales_df, DAILY_KEYS),
        "has_history": (sales_df, SERIES_KEYS),
        "in_catalog": (catalog_df, ["item_id"]),
        "in_stores": (stores_df, ["store_id"]),
        "has_logged_price": (
            price_log_df.dropna(subset=["date", "price"]),
            SERIES_KEYS,
        ),
    }
    for flag_col, (lookup_df, join_keys) in lookups.items():
        flagged_df = flag_matches(flagged_df, lookup_df, join_keys, flag_col)
    return flagged_df


def coverage_failure_counts() -> dict[str, Column]:
    """Return aggregates counting the requests that fail each check. ``leaks`` fails when true, the rest when false."""
    return {name: count_if(col(name) == (name == "leaks")) for name in COVERAGE_CHECKS}


def _unpivot_metrics(df: DataFrame, metrics: dict[str, Column]) -> DataFrame:
    return df.select(
        explode_records(
            {"metric": name, "value": value.cast("double")}
            for name, value in metrics.items()
        )
    )
