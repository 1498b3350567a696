"""Test that batched model fitting matches fitting each configuration individually."""

import numpy as np
import pyarrow as pa

from shelfcast.models import seasonality

DAYS = np.cumsum(np.random.default_rng(0).choice([1, 1, 2, 7, 8, 23], 60)) + 7
QUANTITIES = np.random.default_rng(1).exponential(3, 60) + 1


def test_batched_seasonality_grid_matches_individual_fits(monkeypatch):
    individual_results = {
        name: config.model()(DAYS, QUANTITIES, DAYS + 30)
        for name, config in seasonality.SEASONALITY_GRID.items()
    }
    monkeypatch.setattr(seasonality, "trend_and_seasons", lambda *_, **__: None)
    batched_results = seasonality.make_grid_model()(DAYS, QUANTITIES, DAYS + 30)
    for name, expected in individual_results.items():
        np.testing.assert_allclose(batched_results[name], expected["prediction"])
