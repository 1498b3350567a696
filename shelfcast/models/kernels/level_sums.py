"""Build per-task histograms for one level of several trees.

Only the smaller child of a split is aggregated from rows. Its sibling is derived by histogram subtraction.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import batched
from typing import NamedTuple

import numpy as np

from shelfcast.models.kernels.routing import LeafRouter
from shelfcast.models.kernels.tree_growth import (
    SparseHistogram,
    pack_weighted_labels,
    get_tree_links,
    create_leaves,
    to_sparse_histogram,
    fast_take,
    sum_pairs_by_key,
)
from shelfcast.models.kernels.tree_walk import bootstrap_counts

# Maximum number of consecutive blocks processed per tree, so that its histograms stay in the CPU cache.
_BLOCKS_PER_CHUNK = 4

# Features are bundled into one joint histogram as long as it has at most this many cells.
_MAX_BUNDLE_CELLS = 2**16 - 1


class Level(NamedTuple):
    """A tree, its open leaves (``opened``) and the open nodes of the previous level (``above``)."""

    tree: np.ndarray
    opened: np.ndarray
    above: np.ndarray

    @classmethod
    def first(cls) -> "Level":
        """Create the root level of a new tree."""
        return cls(create_leaves([1]), np.array([0]), np.array([], int))

    def summed(self) -> np.ndarray:
        """Return the leaves whose histograms must be aggregated from rows."""
        return self._families()[1] if len(self.above) else self.opened

    def cells(
        self,
        child_histograms: list[SparseHistogram],
        parent_histograms: list[SparseHistogram],
        bins: Sequence[int],
    ) -> list[SparseHistogram]:
        """Derive the open leaves' histograms from those of the ``summed`` leaves and the previous level."""
        parents, smaller, larger = self._families()
        slots = np.full(len(self.tree), -1)
        larger_child_slots = np.full(len(self.above), -1)
        slots[self.opened] = np.arange(len(self.opened))
        larger_child_slots[parents] = slots[larger]
        histograms = []
        for (keys, pairs), parent_histogram, num_bins in zip(
            child_histograms, parent_histograms, bins
        ):
            terms = (
                (keys, pairs, slots[smaller]),
                (keys, -pairs, slots[larger]),
                (*parent_histogram, larger_child_slots),
            )
            histograms.append(
                sum_pairs_by_key(
                    *map(
                        np.concatenate,
                        zip(*(_remap_nodes(*term, num_bins) for term in terms)),
                    )
                )
            )
        return histograms

    def _families(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the indices in ``above`` of nodes with an open child, then their smaller and larger children."""
        left_children = self.tree["left"][self.above]
        weights = self.tree["weight"]
        has_open_child = np.isin(left_children, self.opened) | np.isin(
            left_children + 1, self.opened
        )
        parents = np.flatnonzero((left_children != self.above) & has_open_child)
        left_children = left_children[parents]
        is_right_smaller = weights[left_children + 1] < weights[left_children]
        return (
            parents,
            left_children + is_right_smaller,
            left_children + ~is_right_smaller,
        )


def build_level_histograms(
    levels: Sequence[Level],
    blocks: Iterable[tuple],
    bins: Sequence[int],
    seeds: Sequence[int] | None = None,
) -> Iterator[list[SparseHistogram]]:
    """Build the per-feature histograms of each level's ``summed`` leaves.

    Each block holds codes, labels and weights. Given a bootstrap seed per level, row hashes replace the weights.
    Trees with identical splits so far, which is common on large datasets, share a single routing pass.
    """
    target_leaves = [level.summed() for level in levels]
    trees_by_structure = {}
    for tree_index, (level, leaves) in enumerate(zip(levels, target_leaves)):
        structure = tuple(
            array.tobytes() for array in (*get_tree_links(level.tree)[:-1], leaves)
        )
        trees_by_structure.setdefault(structure, []).append(tree_index)
    router = LeafRouter(
        get_tree_links(levels[first_index].tree)
        for first_index, *_ in trees_by_structure.values()
    )
    bundles = _FeatureBundles(bins, max(map(len, target_leaves)))
    accumulators = [
        _HistogramAccumulator(len(level.tree), leaves, bundles)
        for level, leaves in zip(levels, target_leaves)
    ]
    for chunk in batched(blocks, min(len(levels), _BLOCKS_PER_CHUNK)):
        evaluated_blocks = [(block[0], router.answers(block[0])) for block in chunk]
        codes, labels, weights_or_hashes = (
            map(np.hstack, zip(*chunk)) if len(chunk) > 1 else chunk[0]
        )
        bundle_codes = bundles.combine(codes)
        for route_index, tree_indices in enumerate(trees_by_structure.values()):
            first_accumulator = accumulators[tree_indices[0]]
            slots = np.concatenate(
                [
                    router.look_up(route_index, first_accumulator.slots, *block)
                    for block in evaluated_blocks
                ]
            )
            active_rows = np.flatnonzero(slots < first_accumulator.nodes)
            active_weights_or_hashes = _select_rows(weights_or_hashes, active_rows)
            for tree_index in tree_indices:
                rows = active_rows
                weights = active_weights_or_hashes
                if seeds:
                    sample_counts = bootstrap_counts(
                        active_weights_or_hashes, seeds[tree_index]
                    )
                    in_bag = np.flatnonzero(sample_counts > 0)
                    rows = fast_take(active_rows, in_bag)
                    weights = fast_take(sample_counts, in_bag)
                accumulators[tree_index].add(
                    _select_rows(slots, rows),
                    _select_rows(bundle_codes, rows),
                    pack_weighted_labels(weights, _select_rows(labels, rows)),
                )
    return (accumulator.cells() for accumulator in accumulators)


class _FeatureBundles:
    """Groups features into bundles (``members``) that share a joint histogram over up to ``max_nodes`` nodes."""

    def __init__(self, bins: Sequence[int], max_nodes: int):
        self.bins, self.members, self.sizes = bins, [], []
        for column in sorted(range(len(bins)), key=lambda column: -bins[column]):
            for bundle_index, bundle_size in enumerate(self.sizes):
                if max_nodes * bundle_size * bins[column] <= _MAX_BUNDLE_CELLS:
                    self.members[bundle_index].append(column)
                    self.sizes[bundle_index] *= bins[column]
                    break
            else:
                self.members.append([column])
                self.sizes.append(bins[column])
        self.key_type = np.min_scalar_type(max_nodes * max(self.sizes))

    def combine(self, codes: np.ndarray) -> np.ndarray:
        """Return a (rows, bundles) matrix of joint bin codes, padded to a width that NumPy copies efficiently."""
        bundle_codes = np.empty(
            (codes.shape[1], 1 << (len(self.members) - 1).bit_length()), self.key_type
        )
        for bundle_index, (first_column, *other_columns) in enumerate(self.members):
            keys = codes[first_column].astype(self.key_type)
            for column in other_columns:
                keys *= self.bins[column]
                keys += codes[column]
            bundle_codes[:, bundle_index] = keys
        return bundle_codes


class _HistogramAccumulator:
    """Accumulates per-bundle histograms for selected leaves of one tree. Other nodes map to a trailing sentinel slot."""

    def __init__(self, tree_size: int, leaves: np.ndarray, bundles: _FeatureBundles):
        self.nodes, self.bundles = len(leaves), bundles
        self.slots = np.full(tree_size, self.nodes, bundles.key_type)
        self.slots[leaves] = np.arange(self.nodes)
        self.sums = [
            np.zeros(self.nodes * bundle_size, complex) for bundle_size in bundles.sizes
        ]

    def add(
        self, slots: np.ndarray, bundle_codes: np.ndarray, pairs: np.ndarray
    ) -> None:
        for sums, bundle_size, codes in zip(
            self.sums, self.bundles.sizes, bundle_codes.T
        ):
            np.add.at(sums, (slots * bundle_size + codes).astype(int), pairs)

    def cells(self) -> list[SparseHistogram]:
        histograms, bins = {}, self.bundles.bins
        for sums, columns in zip(self.sums, self.bundles.members):
            for column in columns:
                sums = sums.reshape(self.nodes, bins[column], -1)
                histograms[column], sums = to_sparse_histogram(
                    sums.sum(axis=2).ravel()
                ), sums.sum(axis=1)
        return [histograms[column] for column in range(len(bins))]


def _select_rows(values: np.ndarray, rows: np.ndarray) -> np.ndarray:
    return (
        values if len(rows) == len(values) else values.take(rows, axis=0, mode="wrap")
    )


def _remap_nodes(
    keys: np.ndarray, pairs: np.ndarray, slot_mapping: np.ndarray, num_bins: int
) -> SparseHistogram:
    """Re-key a histogram to new node slots, dropping nodes that map to -1."""
    old_slots = keys // num_bins
    new_slots = fast_take(slot_mapping, old_slots)
    valid_indices = np.flatnonzero(new_slots >= 0)
    return _select_rows(
        keys + (new_slots - old_slots) * num_bins, valid_indices
    ), _select_rows(pairs, valid_indices)
