"""Test leaf routing and histogram aggregation of synthetic binned rows against a row-by-row reference."""

from unittest.mock import Mock

import numpy as np
import pytest

from shelfcast.models.kernels import routing
from shelfcast.models.kernels.level_sums import Level, build_level_histograms
from shelfcast.models.kernels.routing import LeafRouter
from shelfcast.models.kernels.tree_growth import (
    TreeParams,
    pack_weighted_labels,
    route_to_leaves,
    get_tree_links,
    split_level,
    sum_pairs_by_key,
)
from shelfcast.models.kernels.tree_walk import _BOOTSTRAP_CDF, bootstrap_counts


@pytest.mark.parametrize("bins", [(1, 3, 7, 40, 256), (256,), (1, 2, 70_000)])
def test_histogram_subtraction_recovers_full_level_from_smaller_children(bins):
    rng, num_rows = np.random.default_rng(0), 5_003
    codes = np.array(
        [rng.integers(num_bins, size=num_rows) for num_bins in bins],
        np.min_scalar_type(max(bins) - 1),
    )
    labels = rng.lognormal(size=num_rows)
    row_hashes = rng.integers(-(2**63), 2**63, num_rows)
    blocks = [
        (codes[:, indices].copy(), labels[indices], row_hashes[indices])
        for indices in np.array_split(np.arange(num_rows), 3)
    ]
    params = TreeParams(bins, 11, 2, len(bins), 0)
    weights = bootstrap_counts(row_hashes, 7)
    level, histograms = Level.first(), None
    while len(level.opened):
        _, partial_histograms = build_level_histograms(
            [Level.first(), level], blocks, bins, [1, 7]
        )
        leaves = route_to_leaves(get_tree_links(level.tree), codes)
        router = LeafRouter([get_tree_links(level.tree)])
        assert (
            router.look_up(0, np.arange(len(level.tree)), codes, router.answers(codes))
            == leaves
        ).all()
        if histograms:
            assert level.tree["weight"][level.summed()].sum() <= weights.sum() / 2
        histograms = (
            level.cells(partial_histograms, histograms, bins)
            if histograms
            else partial_histograms
        )
        active_mask = np.isin(leaves, level.opened)
        node_indices = np.searchsorted(level.opened, leaves[active_mask])
        weighted_labels = pack_weighted_labels(weights, labels)[active_mask]
        for (keys, sums), column, num_bins in zip(histograms, codes, bins, strict=True):
            expected_keys, expected_sums = sum_pairs_by_key(
                node_indices * num_bins + column[active_mask], weighted_labels
            )
            np.testing.assert_array_equal(keys, expected_keys)
            np.testing.assert_allclose(sums, expected_sums)
        level = Level(
            *split_level(level.tree, level.opened, histograms, params, 0), level.opened
        )
    assert get_tree_links(level.tree)[-1] == 11


def test_trees_with_identical_splits_share_routing_but_not_bootstrap_weights(
    monkeypatch,
):
    rng = np.random.default_rng(2)
    bins = (8, 8)
    seeds = [1, 2, 3]
    codes = rng.integers(8, size=(2, 2_000), dtype=np.uint8)
    row_hashes = rng.integers(2**63, size=2_000)
    root, levels = Level.first(), []
    for seed, column in zip(seeds, (0, 1, 0)):
        blocks = [(codes, 100.0 * (codes[column] > 5) + rng.random(2_000), row_hashes)]
        [histograms] = build_level_histograms([root], blocks, bins, [seed])
        levels.append(
            Level(
                *split_level(
                    root.tree,
                    root.opened,
                    histograms,
                    TreeParams(bins, 2, 2, 2, 0),
                    seed,
                ),
                root.opened,
            )
        )
    expected = [
        next(build_level_histograms([level], blocks, bins, [seed]))
        for level, seed in zip(levels, seeds)
    ]
    monkeypatch.setattr(routing, "_turns", Mock(wraps=routing._turns))
    np.testing.assert_equal(
        list(build_level_histograms(levels, blocks, bins, seeds)), expected
    )
    assert routing._turns.call_count == 2


def test_bootstrap_counts_match_inverse_cdf_sampling():
    hashes = np.random.default_rng(1).integers(2**64, size=500_000, dtype=np.uint64)
    uniform_samples = hashes * (
        np.random.default_rng(3).integers(2**64, dtype=np.uint64) | np.uint64(1)
    )
    expected = sum(
        uniform_samples > int(cumulative_prob * 2**64)
        for cumulative_prob in _BOOTSTRAP_CDF
    )
    np.testing.assert_array_equal(bootstrap_counts(hashes, 3), expected)
