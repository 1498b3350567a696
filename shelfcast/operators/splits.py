"""Train, validation and test splits. Each adds a ``split`` column and keeps all rows."""

import math
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit, when

from shelfcast.conventions import DAILY_KEYS
from shelfcast.errors import DataCheckError
from shelfcast.functions.dates import month_start
from shelfcast.functions.numbers import deterministic_uniform
from shelfcast.operators.rollups import drop_null_keys
from shelfcast.reporting import collect_metrics

TRAIN = "train"
VALIDATION = "validation"
TEST = "test"


def split_by_hash(
    df: DataFrame, fractions: Mapping[str, float], seed: int, keys: Sequence[str]
) -> DataFrame:
    """Assign rows to the named splits by a seeded hash of their keys."""
    if min(fractions.values()) < 0 or not math.isclose(sum(fractions.values()), 1):
        raise ValueError(
            f"Shares must not be negative and must sum to 1: {dict(fractions)}"
        )
    random_value = deterministic_uniform(keys, seed)
    *leading_splits, last_split = fractions
    split_exprs, upper_bound = [], 0.0
    for name in leading_splits:
        upper_bound += fractions[name]
        split_exprs.append(when(random_value < upper_bound, name))
    return df.withColumn("split", coalesce(*split_exprs, lit(last_split)))


def split_holdout(
    df: DataFrame, seed: int, fraction: float = 0.2, keys: Sequence[str] = DAILY_KEYS
) -> DataFrame:
    """Hold out a random fraction of rows for validation."""
    return split_by_hash(df, {TRAIN: 1 - fraction, VALIDATION: fraction}, seed, keys)


def split_train_validation_test(
    daily_df: DataFrame, seed: int, fractions: Sequence[float] = (0.6, 0.2, 0.2)
) -> DataFrame:
    """Randomly split daily rows into training, validation and test sets."""
    return split_by_hash(
        daily_df,
        dict(zip((TRAIN, VALIDATION, TEST), fractions, strict=True)),
        seed,
        DAILY_KEYS,
    )


def with_folds(daily_df: DataFrame, num_folds: int, seed: int) -> DataFrame:
    """Add a random zero-based ``fold`` index, independent of a split made with the same seed."""
    return daily_df.withColumn(
        "fold",
        floor(deterministic_uniform(DAILY_KEYS, f"fold {seed}") * num_folds).cast(
            "int"
        ),
    )


def filter_split(df: DataFrame, split: str) -> DataFrame:
    """Return the rows in the given split."""
    return df.filter(col("split") == split)


def get_latest_month(history_df: DataFrame) -> date | None:
    """Return the first day of the latest month, ignoring rows with null keys."""
    return collect_metrics(
        drop_null_keys(history_df), month=month_start(F.max("date"))
    )["month"]


def split_by_time(daily_df: DataFrame, cutoff: date | None) -> DataFrame:
    """Hold out the rows dated on or after the cutoff for validation."""
    return daily_df.withColumn(
        "split", when(col("date") >= lit(cutoff), VALIDATION).otherwise(TRAIN)
    )


def check_temporal_order(df: DataFrame) -> None:
    """Raise ``DataCheckError`` unless every training date precedes every validation date."""
    last_train_date, first_validation_date = collect_metrics(
        df,
        last=F.max(when(col("split") == TRAIN, col("date"))),
        first=F.min(when(col("split") == VALIDATION, col("date"))),
    ).values()
    if (
        last_train_date
        and first_validation_date
        and last_train_date >= first_validation_date
    ):
        raise DataCheckError(
            f"Training runs to {last_train_date}, but validation starts on {first_validation_date}"
        )


def check_unique_keys(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise ``DataCheckError`` with an example if there are duplicate keys."""
    duplicate = df.groupBy(*keys).count().filter(col("count") > 1).first()
    if duplicate:
        raise DataCheckError(f"Keys are not unique: {duplicate.asDict()}")
