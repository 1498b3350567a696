"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from shelfcast.plans import (
    baselines,
    exploration,
    features,
    ingest,
    live,
    model_selection,
    monitoring,
    preparation,
    pricing,
    production,
    time_series,
    tree_forecasts,
)

_JOB_MODULES = (
    ingest,
    preparation,
    exploration,
    features,
    pricing,
    baselines,
    production,
    tree_forecasts,
    time_series,
    model_selection,
    monitoring,
    live,
)

# A job is any public function defined in these modules whose first parameter is named ``spark``.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _JOB_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
    and next(iter(inspect.signature(function).parameters)) == "spark"
}
