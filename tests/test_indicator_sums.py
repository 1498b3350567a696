"""Test the partial aggregates emitted by a single indicator forest task."""

import numpy as np

from shelfcast.models.kernels.tree_walk import (
    SPLIT_DTYPE,
    bootstrap_weights,
    compute_node_sums,
)


def test_task_emits_only_best_local_item_per_node():
    rng, num_rows = np.random.default_rng(0), 10_000
    prices = rng.integers(2, size=num_rows)
    items = np.arange(num_rows) // 40
    hashes = rng.integers(2**63, size=num_rows)
    quantities = rng.random(num_rows) + 50 * (items == 7)
    weights = bootstrap_weights(hashes, 0)
    row_stats = np.array([weights > 0, weights, weights * quantities])
    root = np.array(
        [
            (
                0,
                0,
                0,
                1.0,
                *row_stats[:, prices == 0].sum(axis=1),
                *row_stats.sum(axis=1),
            )
        ],
        SPLIT_DTYPE,
    )
    _, item_sums = compute_node_sums(
        [(np.array([prices, items]), quantities, hashes)], [0], [root], 1, (5, 2)
    )
    assert (list(item_sums["node"]), list(item_sums["code"])) == ([0, 1], [7, 7])
    assert item_sums["weight"].sum() == weights[items == 7].sum()
