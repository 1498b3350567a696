"""Linear models, fitted in a single pass over the data with MLlib's normal-equation solver."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, lit, stddev_pop, when

from shelfcast.functions.reshape import alias_columns
from shelfcast.models.encoding import LABEL_COLUMN, FEATURES_COLUMN
from shelfcast.reporting import collect_metrics


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear model: an intercept and one weight per feature column."""

    intercept: float
    weights: dict[str, float]

    def value(self) -> Column:
        """Return the model's prediction as a column expression."""
        return sum(
            (col(name) * weight for name, weight in self.weights.items()),
            lit(self.intercept),
        )


def fit_least_squares(df: DataFrame, features: Sequence[str]) -> LinearModel:
    """Fit an ordinary least squares regression of quantity on the features, with an intercept."""
    return _fit(df, features, LinearRegression())


def fit_elastic_net(
    df: DataFrame, features: Sequence[str], reg_param: float, l1_ratio: float
) -> LinearModel:
    """Fit an elastic net on features and quantity standardised to zero mean and unit variance.

    Minimises half the mean squared error plus ``reg_param`` times a mix of the L1 norm of the weights
    (``l1_ratio``) and half their squared L2 norm (``1 - l1_ratio``). Constant columns get a weight of 0.
    """

    def mean_and_std(name: str) -> Column:
        return array(avg(name), when(F.min(name) < F.max(name), stddev_pop(name)))

    stats = collect_metrics(
        df, **{name: mean_and_std(name) for name in (*features, LABEL_COLUMN)}
    )
    scaled_cols = {
        name: (col(name) - mean) / std for name, (mean, std) in stats.items() if std
    }
    non_constant_features = [name for name in features if name in scaled_cols]
    weights = dict.fromkeys(features, 0.0)
    if non_constant_features and LABEL_COLUMN in scaled_cols:
        estimator = LinearRegression(
            regParam=reg_param, elasticNetParam=l1_ratio, fitIntercept=False
        )
        weights |= _fit(
            df.select(*alias_columns(scaled_cols)), non_constant_features, estimator
        ).weights
    return LinearModel(0.0, weights)


def _fit(
    df: DataFrame, features: Sequence[str], estimator: LinearRegression
) -> LinearModel:
    vectors_df = VectorAssembler(
        inputCols=list(features), outputCol=FEATURES_COLUMN
    ).transform(df)
    model = estimator.setParams(
        labelCol=LABEL_COLUMN, solver="normal", maxIter=1000, tol=1e-12
    ).fit(vectors_df)
    return LinearModel(
        model.intercept, dict(zip(features, model.coefficients.toArray().tolist()))
    )
