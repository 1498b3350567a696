"""Per-task kernels for growing a regression tree: aggregate binned rows into histograms and select splits.

A tree is an array of ``NODE_DTYPE`` records. The root has path 1, and path p has children 2p and 2p + 1, stored at
``left`` and ``left + 1``. A row goes right if its value exceeds the ``edge`` threshold; a leaf points to itself.
Row data has shape (features, rows). A *pair* packs a weight and a weighted label into one complex number, so both
are summed in one operation. A ``SparseHistogram`` holds one feature's sorted keys (node * bins + bin) and their pairs.
"""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np

NODE_DTYPE = np.dtype(
    [(name, np.int64) for name in ("path", "column", "edge", "left")]
    + [(name, np.float64) for name in ("weight", "value", "gain")]
)
LEAF_EDGE = 2**31 - 1

# Rows per block, chosen to fit in the CPU cache.
BLOCK_ROWS = 30_000

# Relative differences between child means below this tolerance are treated as rounding error.
_ROUNDING_TOLERANCE = 1e-10

# Sorting one key costs more than zeroing and scanning this many dense histogram cells.
_CELLS_PER_SORTED_KEY = 12

SparseHistogram = tuple[np.ndarray, np.ndarray]


class TreeParams(NamedTuple):
    """Bin counts per feature, tree growth limits, and the number of features sampled per split (``tried``)."""

    bins: tuple[int, ...]
    max_depth: int
    min_leaf: int
    tried: int
    seed: int
    min_split: int = 2


def fast_take(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Gather valid indices along the last axis. Wrap mode is several times faster than bounds checking."""
    return values.take(indices, axis=-1, mode="wrap")


def create_leaves(paths: Sequence[int], start_index: int = 0) -> np.ndarray:
    """Create leaf records to be stored in the tree array starting at ``start_index``."""
    nodes = np.zeros(len(paths), NODE_DTYPE)
    nodes["path"], nodes["edge"], nodes["left"] = (
        paths,
        LEAF_EDGE,
        start_index + np.arange(len(paths)),
    )
    return nodes


def get_tree_links(tree: np.ndarray) -> tuple:
    """Return each node's column, threshold and left child, plus the tree depth, for ``route_to_leaves``."""
    depth = int(tree["path"].max()).bit_length() - int(tree["path"].min()).bit_length()
    return (
        tree["column"].copy(),
        tree["edge"].astype(np.int32),
        tree["left"].copy(),
        depth,
    )


def route_to_leaves(
    links: tuple, rows: np.ndarray, nodes: np.ndarray | None = None
) -> np.ndarray:
    """Return each row's leaf index, starting from the root or from the given nodes."""
    columns, thresholds, left_children, remaining_depth = links
    if nodes is None:
        nodes = (rows[columns[0]] > thresholds[0].item()) + left_children[0]
        remaining_depth = remaining_depth - 1
    flat_values = rows.ravel()
    column_offsets = columns * rows.shape[1]
    row_indices = np.arange(rows.shape[1])
    for _ in range(remaining_depth):
        flat_indices = fast_take(column_offsets, nodes)
        flat_indices += row_indices
        goes_right = fast_take(flat_values, flat_indices) > fast_take(thresholds, nodes)
        nodes = fast_take(left_children, nodes)
        nodes += goes_right
    return nodes


def pack_weighted_labels(weights: np.ndarray | int, labels: np.ndarray) -> np.ndarray:
    """Pack each row's weight (real part) and weighted label (imaginary part) into a complex number."""
    pairs = np.empty(len(labels), complex)
    pairs.real, pairs.imag = weights, weights * labels
    return pairs


def sum_pairs_by_key(keys: np.ndarray, pairs: np.ndarray) -> SparseHistogram:
    """Sum the pairs by key, dropping keys whose total weight is not positive."""
    if (dense_size := keys.max(initial=-1) + 1) <= _CELLS_PER_SORTED_KEY * len(keys):
        sums = np.zeros(dense_size, complex)
        # An unpickled array has its own dtype instance, which would send NumPy down a much slower path.
        np.add.at(sums, keys, pairs.view(complex))
        return to_sparse_histogram(sums)
    order = np.argsort(keys)
    group_starts = np.flatnonzero(np.diff(keys := fast_take(keys, order), prepend=-1))
    nonempty_groups, sums = to_sparse_histogram(
        np.add.reduceat(fast_take(pairs, order), group_starts)
    )
    return keys[group_starts[nonempty_groups]], sums


def merge_histograms(*partials: list[SparseHistogram]) -> list[SparseHistogram]:
    """Merge the partial per-feature histograms of several tasks."""
    return [
        sum_pairs_by_key(*map(np.concatenate, zip(*feature_histograms)))
        for feature_histograms in zip(*partials)
    ]


def split_level(
    tree: np.ndarray,
    open_leaves: np.ndarray,
    histograms: Iterable[SparseHistogram],
    params: TreeParams,
    tree_index: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Split the open leaves to minimize squared error. Return the updated tree and its splittable new children."""
    feature_mask = sample_features(tree["path"][open_leaves], params, tree_index)
    slots = np.arange(len(open_leaves))
    candidates = []
    for column, ((keys, pairs), num_bins) in enumerate(zip(histograms, params.bins)):
        if len(tree) == 1 and (root_sums := pairs.sum()).real:
            tree = tree.copy()
            tree["weight"], tree["value"] = (
                root_sums.real,
                root_sums.imag / root_sums.real,
            )
        sampled_cells = np.flatnonzero(
            fast_take(feature_mask[column], keys // num_bins)
        )
        candidates.append(
            (
                np.full(len(open_leaves), column),
                slots * num_bins,
                fast_take(keys, sampled_cells),
                fast_take(pairs, sampled_cells),
            )
        )
    return apply_best_splits(tree, open_leaves, candidates, params)


def apply_best_splits(
    tree: np.ndarray,
    open_leaves: np.ndarray,
    candidates: Iterable[tuple],
    params: TreeParams,
) -> tuple[np.ndarray, np.ndarray]:
    """Apply the best candidate split to each open leaf, returning the same result as ``split_level``.

    A candidate holds a feature and key offset per open leaf, then all keys and pairs. Ties go to the earlier candidate.
    """
    tree = tree.copy()
    child_sums = np.zeros((len(open_leaves), 2), complex)
    for columns, key_offsets, keys, pairs in candidates:
        cell_counts = np.diff(np.searchsorted(keys, key_offsets), append=len(keys))
        can_split = (cell_counts > 1) & (
            tree["weight"][open_leaves] >= params.min_split
        )
        eligible_cells = np.flatnonzero(np.repeat(can_split, cell_counts))
        has_split, split_indices, candidate_sums, gains = _find_best_splits(
            cell_counts[can_split], fast_take(pairs, eligible_cells), params.min_leaf
        )
        slots = np.flatnonzero(can_split)[has_split]
        is_better = gains > tree["gain"][open_leaves[slots]]
        nodes = open_leaves[slots[is_better]]
        thresholds = keys[eligible_cells[split_indices]] - key_offsets[slots]
        tree["column"][nodes] = columns[slots[is_better]]
        tree["edge"][nodes], tree["gain"][nodes] = (
            thresholds[is_better],
            gains[is_better],
        )
        child_sums[slots[is_better]] = candidate_sums[is_better]
    is_split = tree["gain"][open_leaves] > 0
    parents = open_leaves[is_split]
    child_sums = child_sums[is_split].ravel()
    children = create_leaves(
        (2 * tree["path"][parents, None] + [0, 1]).ravel(), len(tree)
    )
    children["weight"], children["value"] = (
        child_sums.real,
        child_sums.imag / child_sums.real,
    )
    tree["left"][parents] = children["left"][::2]
    return (
        np.concatenate([tree, children]),
        children["left"][_is_splittable(children, params)],
    )


def prune_tree(tree: np.ndarray, params: TreeParams) -> np.ndarray:
    """Prune a tree grown with a larger ``max_depth`` or smaller ``min_split`` to the one ``params`` would produce."""
    is_split = (tree["edge"] != LEAF_EDGE) & _is_splittable(tree, params)
    left_children = tree["left"][is_split]
    is_kept = np.zeros(len(tree), bool)
    is_kept[0] = is_kept[left_children] = is_kept[left_children + 1] = True
    pruned = create_leaves(tree["path"][is_kept])
    is_internal = is_split[is_kept]
    pruned[is_internal] = tree[is_split]
    pruned["left"][is_internal] = np.cumsum(is_kept)[left_children] - 1
    pruned["weight"], pruned["value"] = tree["weight"][is_kept], tree["value"][is_kept]
    return pruned


def stops(tree: np.ndarray, params: TreeParams) -> np.ndarray:
    """Map each node to itself, or to its nearest remaining ancestor if ``prune_tree`` would remove it."""
    target_nodes = np.arange(len(tree), dtype=np.min_scalar_type(len(tree)))
    pruned_splits = np.flatnonzero(
        (tree["edge"] != LEAF_EDGE) & ~_is_splittable(tree, params)
    )
    left_children = tree["left"][pruned_splits]
    target_nodes[left_children] = target_nodes[left_children + 1] = pruned_splits
    while not np.array_equal(
        ancestors := fast_take(target_nodes, target_nodes), target_nodes
    ):
        target_nodes = ancestors
    return target_nodes


def _is_splittable(nodes: np.ndarray, params: TreeParams) -> np.ndarray:
    return (nodes["path"] < 1 << params.max_depth) & (
        nodes["weight"] >= max(2 * params.min_leaf, params.min_split)
    )


def _find_best_splits(
    cell_counts: np.ndarray, pairs: np.ndarray, min_leaf: int
) -> tuple[np.ndarray, ...]:
    """Return a mask of nodes with a valid split and, for each, the last left cell, both children's pairs and the gain.

    Gains are compared in single precision to mask rounding differences caused by summation order.
    """
    starts = np.cumsum(cell_counts) - cell_counts
    node_sums = np.add.reduceat(pairs, starts)
    centred = pairs.copy()
    centred.imag -= pairs.real * np.repeat(node_sums.imag / node_sums.real, cell_counts)
    left_sums = np.cumsum(centred)
    left_sums -= np.repeat(left_sums[starts] - centred[starts], cell_counts)
    right_weights = np.repeat(node_sums.real, cell_counts) - left_sums.real
    scores = (
        left_sums.imag**2 / np.maximum(left_sums.real * right_weights, 1)
    ).astype(np.float32)
    scores[np.minimum(left_sums.real, right_weights) < min_leaf] = 0
    best_scores = np.maximum.reduceat(scores, starts)
    best_indices = np.flatnonzero(scores == np.repeat(best_scores, cell_counts))
    starts = starts[best_scores > 0]
    cell_counts = cell_counts[best_scores > 0]
    split_indices = best_indices[np.searchsorted(best_indices, starts)]
    bounds = np.column_stack([starts, split_indices + 1, starts + cell_counts]).ravel()
    child_sums = np.add.reduceat(np.append(pairs, 0), bounds).reshape(-1, 3)[:, :2]
    (best_left_weights, best_right_weights), (left_means, right_means) = (
        child_sums.real.T,
        (child_sums.imag / child_sums.real).T,
    )
    gains = (
        (left_means - right_means) ** 2
        * best_left_weights
        * best_right_weights
        / (best_left_weights + best_right_weights)
    )
    return (
        best_scores > 0,
        split_indices,
        child_sums,
        np.where(
            np.abs(left_means - right_means) > _ROUNDING_TOLERANCE * np.abs(left_means),
            gains,
            0,
        ).astype(np.float32),
    )


def sample_features(
    paths: np.ndarray, params: TreeParams, tree_index: int
) -> np.ndarray:
    """Return a (features, nodes) mask of sampled features, determined by the seed, tree index and node path."""
    below_max_depth = paths < 1 << params.max_depth
    if params.tried >= len(params.bins):
        return np.tile(below_max_depth, (len(params.bins), 1))
    rng = np.random.default_rng([params.seed % 2**64, tree_index])
    first_multiplier, second_multiplier = (
        rng.integers(2**64, size=(2, len(params.bins), 1), dtype=np.uint64) | 1
    )
    mixed = paths.astype(np.uint64) * first_multiplier
    hashes = (mixed ^ mixed >> 32) * second_multiplier
    return (hashes <= np.sort(hashes, axis=0)[params.tried - 1]) & below_max_depth


def to_sparse_histogram(sums: np.ndarray) -> SparseHistogram:
    """Convert a dense histogram to sparse form, keeping only cells with positive weight."""
    keys = np.flatnonzero(sums.real > 0)
    return keys, fast_take(sums, keys)
