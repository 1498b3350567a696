"""Configuration for the per-series trend and seasonality model."""

from contextlib import suppress
from functools import partial
from itertools import product
from typing import NamedTuple

import numpy as np

from shelfcast.models.kernels.seasonal import in_settings, trend_and_seasons
from shelfcast.models.per_series import SeriesModel

MODES = ("additive", "multiplicative")


class SeasonalityConfig(NamedTuple):
    """The seasonality mode and which seasonal components are enabled."""

    mode: str
    weekly: bool
    yearly: bool

    def model(self) -> SeriesModel:
        """Return the series model for this configuration."""
        if self.mode not in MODES:
            raise ValueError(f"The mode must be one of {MODES}, not {self.mode!r}")
        return partial(
            trend_and_seasons,
            additive=self.mode == "additive",
            weekly=self.weekly,
            yearly=self.yearly,
        )


SEASONALITY_GRID = {
    f"setting_{index}": SeasonalityConfig(*params)
    for index, params in enumerate(product(MODES, (False, True), (False, True)))
}


def make_grid_model() -> SeriesModel:
    """Return a model that predicts with every config in ``SEASONALITY_GRID``, using the mean for any that fail."""
    models = {name: config.model() for name, config in SEASONALITY_GRID.items()}
    config_flags = [
        (mode == "additive", weekly, yearly)
        for mode, weekly, yearly in SEASONALITY_GRID.values()
    ]

    def fit_all(
        days: np.ndarray, quantities: np.ndarray, forecast_days: np.ndarray
    ) -> dict[str, np.ndarray]:
        with suppress(ValueError):
            batch_predictions = in_settings(
                days, quantities, forecast_days, config_flags
            )["prediction"]
            return dict(zip(models, np.asarray_chkfinite(batch_predictions)))
        predictions = dict.fromkeys(
            models, np.full(len(forecast_days), quantities.mean())
        )
        for name, model in models.items():
            with suppress(ValueError):
                predictions[name] = np.asarray_chkfinite(
                    model(days, quantities, forecast_days)["prediction"]
                )
        return predictions

    return fit_all
