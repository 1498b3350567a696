"""Forecast error metrics as aggregate expressions, usable in any ``agg`` and for tuning."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, sqrt, try_divide, var_pop, when

Metric = Callable[[Column, Column], Column]
"""Builds an aggregate expression from the actual and predicted columns."""

# Quantities have three decimal places, so anything smaller is floating-point summation error and counts as zero.
MIN_NONZERO_QUANTITY = 0.0005


def rmse(actual: Column, predicted: Column) -> Column:
    """Root mean squared error."""
    return sqrt(_mean_squared_error(actual, predicted))


def mae(actual: Column, predicted: Column) -> Column:
    """Mean absolute error."""
    return avg(F.abs(predicted - actual))


def mape(actual: Column, predicted: Column) -> Column:
    """Mean absolute percentage error, over rows with a nonzero actual value (sales or returns)."""
    return 100 * avg(
        when(
            F.abs(actual) >= MIN_NONZERO_QUANTITY,
            F.abs(predicted - actual) / F.abs(actual),
        )
    )


def bias(actual: Column, predicted: Column) -> Column:
    """Mean error; positive when over-forecasting."""
    return avg(predicted - actual)


def r2(actual: Column, predicted: Column) -> Column:
    """Coefficient of determination; null if the actual values are constant."""
    unexplained_ratio = try_divide(
        _mean_squared_error(actual, predicted), var_pop(actual)
    )
    return when(F.min(actual) < F.max(actual), 1 - unexplained_ratio)


def scores(
    *metrics: Metric, actual: str = "quantity", predicted: str = "prediction"
) -> list[Column]:
    """Build one aggregate expression per metric, aliased to the metric's function name."""
    return [
        metric(col(actual), col(predicted)).alias(metric.__name__) for metric in metrics
    ]


def _mean_squared_error(actual: Column, predicted: Column) -> Column:
    error = predicted - actual
    return avg(error * error)
