"""Target encoding and quantization of features for tree models.

MLlib trees store features densely, so one-hot encoding items is infeasible, and its categorical
splits need one bin per item. Each category is therefore replaced by its mean quantity in the
training data. For squared error, the optimal binary split of categories is a threshold on those
means (Fisher, "On Grouping for Maximum Homogeneity", 1958). Feature vectors stay small, and the
means are kept in a lookup table that can be as large as the catalog.

Trees support a limited number of thresholds, so means and numeric features are quantized to a grid.
The grid is based on values rather than quantiles, so even a rare item can be separated from any item
at least one step away. Items within one step can be separated only by their other features.
"""

import json
import math
from collections.abc import Collection
from dataclasses import asdict, astuple, dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    avg,
    coalesce,
    col,
    isnotnull,
    lit,
    rint,
    signum,
    sinh,
    when,
)

from shelfcast.functions.numbers import row_count
from shelfcast.operators.joins import broadcast_if_small, lookup_join
from shelfcast.reporting import collect_metrics
from shelfcast.sources.files import read_text, write_text
from shelfcast.sources.workspace import materialize, create_small_df

LABEL_COLUMN = "quantity"
FEATURES_COLUMN = "features"

# Placeholder for missing numeric values. It is below all real values, so a single split can isolate it.
MISSING_SENTINEL = -1e12

# Forecast dates never appear in the training data, so fall back to the mean for that day of the week.
_PROXY_COLUMNS = {"date": "day_of_week"}

# Grid steps are uniform on the asinh scale: at most 6% wide (0.06 near zero), and finer for narrow value ranges.
_WIDEST_STEP, _FEWEST_STEPS = 0.06, 64

_MEANS_SCHEMA = "feature string, category string, mean float"


@dataclass(frozen=True)
class FeatureSet:
    """The categorical and numeric feature columns of a model."""

    categories: tuple[str, ...] = ()
    numbers: tuple[str, ...] = ()

    @property
    def names(self) -> tuple[str, ...]:
        """All column names, in feature vector order."""
        return self.categories + self.numbers

    def without(self, drop_cols: Collection[str]) -> "FeatureSet":
        """Return a copy without the given columns."""
        return FeatureSet(
            *(
                tuple(name for name in columns if name not in drop_cols)
                for columns in astuple(self)
            )
        )

    def __add__(self, other: "FeatureSet") -> "FeatureSet":
        return FeatureSet(
            self.categories + other.categories, self.numbers + other.numbers
        )


@dataclass(frozen=True)
class FeatureEncoding:
    """A fitted target encoder and quantizer.

    ``means`` holds the mean label of each category. For each feature, ``sizes`` holds its cardinality,
    ``typical`` the average of its category means, and ``steps`` its quantization step.
    """

    features: FeatureSet
    means: DataFrame
    sizes: dict[str, int]
    typical: dict[str, float]
    steps: dict[str, float]

    @classmethod
    def fit(
        cls, train_df: DataFrame, features: FeatureSet, resolution: int = 1
    ) -> "FeatureEncoding":
        """Compute all category means in one aggregation. Quantization steps are divided by ``resolution``."""
        means_df = materialize(_compute_category_means(train_df, features.categories))
        agg_exprs = (row_count(), avg("mean").cast("float"), _asinh_range("mean"))
        summary = means_df.groupBy("feature").agg(*agg_exprs).collect()
        cardinalities, default_means, ranges = (
            {row.feature: row[i] for row in summary} for i in (1, 2, 3)
        )
        if features.numbers:
            ranges |= collect_metrics(
                train_df, **{name: _asinh_range(name) for name in features.numbers}
            )
        steps = {
            name: min((ranges.get(name) or math.inf) / _FEWEST_STEPS, _WIDEST_STEP)
            / resolution
            for name in features.names
        }
        return cls(features, means_df, cardinalities, default_means, steps)

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the ``features`` vector column. Unseen and null categories fall back to a default mean."""
        encoded_df, input_cols = self.with_inputs(df)
        return (
            VectorAssembler(inputCols=input_cols, outputCol=FEATURES_COLUMN)
            .transform(encoded_df)
            .selectExpr(*df.columns, FEATURES_COLUMN)
        )

    def with_inputs(self, df: DataFrame) -> tuple[DataFrame, list[str]]:
        """Add one encoded column per feature and return the DataFrame along with those column names."""
        encoded_df, dtypes = df, dict(df.dtypes)
        for name in self.features.categories:
            means_df = self.means.filter(f"feature = '{name}'").selectExpr(
                f"try_cast(category AS {dtypes[name]}) AS {name}",
                f"mean AS _mean_{name}",
            )
            means_df = means_df.withColumn(
                f"_step_{name}",
                self._rounded(col(f"_mean_{name}").cast("double"), name),
            )
            encoded_df = lookup_join(
                encoded_df,
                broadcast_if_small(means_df, self.sizes.get(name, 0)),
                [name],
            )
        input_exprs = {
            f"_input_{name}": self._input(name) for name in self.features.names
        }
        return encoded_df.withColumns(input_exprs), list(input_exprs)

    def save(self, path: str) -> None:
        """Write the encoding to a new directory."""
        self.means.write.parquet(f"{path}/means")
        summary = {
            **asdict(self.features),
            "sizes": self.sizes,
            "typical": self.typical,
            "steps": self.steps,
        }
        write_text(self.means.sparkSession, f"{path}/summary.json", json.dumps(summary))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FeatureEncoding":
        """Load an encoding written by ``save``."""
        summary = json.loads(read_text(spark, f"{path}/summary.json"))
        features = FeatureSet(tuple(summary["categories"]), tuple(summary["numbers"]))
        means_df = spark.read.schema(_MEANS_SCHEMA).parquet(f"{path}/means")
        return cls(
            features, means_df, summary["sizes"], summary["typical"], summary["steps"]
        )

    def _input(self, name: str) -> Column:
        if name in self.features.numbers:
            return self._rounded(
                coalesce(col(name).cast("double"), lit(MISSING_SENTINEL)), name
            )
        proxy_cols = [
            f"_mean_{other}"
            for other in self.features.categories
            if other == _PROXY_COLUMNS.get(name)
        ]
        fallback = coalesce(*proxy_cols, lit(self.typical.get(name, MISSING_SENTINEL)))
        # Quantization is slow, so known categories are quantized once in the lookup table rather than per row.
        return coalesce(f"_step_{name}", self._rounded(fallback, name))

    def _rounded(self, value: Column, name: str) -> Column:
        return _quantize(value, self.steps.get(name))


def _compute_category_means(train_df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    if not columns:
        return create_small_df(train_df.sparkSession, [], _MEANS_SCHEMA)
    grouped_df = train_df.groupingSets([[name] for name in columns], *columns).agg(
        avg(LABEL_COLUMN).alias("mean")
    )
    # Cast to single precision to mask floating-point noise caused by summation order.
    return grouped_df.select(
        coalesce(*(when(isnotnull(name), name) for name in columns)).alias("feature"),
        coalesce(*(col(name).cast("string") for name in columns)).alias("category"),
        col("mean").cast("float"),
    ).dropna()


def _asinh_range(name: str) -> Column:
    """Return an aggregate expression for the column's range (max minus min) on the asinh scale."""
    value = col(name).cast("float")
    return asinh(F.max(value)) - asinh(F.min(value))


def _quantize(value: Column, step: float | None) -> Column:
    if step is None:
        return value
    return signum(value) * sinh(rint(asinh(F.abs(value)) / step) * step)
