"""Route one task's rows through the trees of an indicator forest and aggregate them per node.

The root of tree t has node ID t. On the next level, node n has children 2n, for rows that satisfy its
split condition, and 2n + 1. A *level* is an array of ``SPLIT_DTYPE`` records sorted by node.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfcast.models.kernels.tree_growth import fast_take

# The numeric feature comes first in a row's codes; the remaining features are categorical.
NUMERIC_COLUMN = 0

SUM_FIELDS = ("rows", "weight", "total")

# A split record also stores the sums for the rows that satisfy its condition and for the whole node.
SPLIT_DTYPE = np.dtype(
    [(name, np.int64) for name in ("node", "column", "code")]
    + [
        (name, np.float64)
        for name in ("gain", *SUM_FIELDS, *(f"node_{name}" for name in SUM_FIELDS))
    ]
)

_CODE_LIMITS = np.iinfo(np.int64)
_MAX_DENSE_CELLS = 1 << 20

# Poisson bootstrap: the number of times a row is sampled for a tree follows Poisson(1).
_BOOTSTRAP_CDF = np.array(
    list(accumulate(math.exp(-1) / math.factorial(count) for count in range(12)))
)
_BOOTSTRAP_THRESHOLDS = np.array(
    [int(probability * 2**64) for probability in _BOOTSTRAP_CDF], np.uint64
)

# The top 14 bits of a random value determine the sample count, unless a CDF threshold has the same prefix.
_LATER_BITS, _UNSETTLED = 50, 255
_BOOTSTRAP_COUNTS_BY_PREFIX = np.searchsorted(
    _BOOTSTRAP_THRESHOLDS >> _LATER_BITS, np.arange(2**64 >> _LATER_BITS)
).astype(np.uint8)
_BOOTSTRAP_COUNTS_BY_PREFIX[_BOOTSTRAP_THRESHOLDS >> _LATER_BITS] = _UNSETTLED


def bootstrap_weights(row_hashes: np.ndarray, tree_index: int) -> np.ndarray:
    """Return ``bootstrap_counts`` as floats."""
    return bootstrap_counts(row_hashes, tree_index).astype(float)


def bootstrap_counts(row_hashes: np.ndarray, tree_index: int) -> np.ndarray:
    """Return each row's bootstrap sample count for one tree, derived from its hash times a per-tree odd multiplier."""
    multiplier = np.random.default_rng(tree_index).integers(
        2**64, dtype=np.uint64
    ) | np.uint64(1)
    random_values = row_hashes.view(np.uint64) * multiplier
    sample_counts = fast_take(
        _BOOTSTRAP_COUNTS_BY_PREFIX, (random_values >> _LATER_BITS).view(np.int64)
    )
    ambiguous_rows = np.flatnonzero(sample_counts == _UNSETTLED)
    sample_counts[ambiguous_rows] = np.searchsorted(
        _BOOTSTRAP_THRESHOLDS, random_values[ambiguous_rows]
    )
    return sample_counts


def compute_node_sums(
    blocks: Sequence[tuple],
    tree_indices: Iterable[int],
    levels: Sequence[np.ndarray],
    partition_column: int,
    min_rows: tuple[int, int],
) -> Iterator[dict[str, np.ndarray]]:
    """Yield the row count, weight and weighted total per open node and code, for each tree and column.

    Each block holds codes of shape (columns, rows), quantities and row hashes. Blocks are partitioned by
    ``partition_column``, so its sums are final and are filtered to each node's best within ``min_rows`` (split, leaf).
    """
    shared_columns = [
        column for column in range(len(blocks[0][0])) if column != partition_column
    ]
    vocabularies = {
        column: _build_vocabulary(codes[column] for codes, _, _ in blocks)
        for column in shared_columns
    }
    indexed_blocks = [
        [_index_codes(vocabularies[column], codes[column]) for column in shared_columns]
        for codes, _, _ in blocks
    ]
    partition_encodings = [
        (
            np.unique(codes[partition_column], return_inverse=True)
            if partition_column >= 0
            else None
        )
        for codes, _, _ in blocks
    ]
    for tree_index in tree_indices:
        routing_tables, open_nodes, node_sums = _route(tree_index, levels)
        if not len(open_nodes):
            continue
        accumulators = {
            column: _CellAccumulator(len(open_nodes) * len(vocabularies[column]))
            for column in shared_columns
        }
        partition_sums = []
        for (codes, quantities, hashes), indexed_columns, partition_encoding in zip(
            blocks, indexed_blocks, partition_encodings
        ):
            sample_counts = bootstrap_counts(hashes, tree_index)
            rows, slots = _route_to_open_nodes(
                codes, np.flatnonzero(sample_counts > 0), routing_tables
            )
            weights = fast_take(sample_counts, rows).astype(float)
            row_stats = (
                np.ones(len(rows)),
                weights + 1j * (weights * fast_take(quantities, rows)),
            )
            for column, code_indices in zip(shared_columns, indexed_columns):
                accumulators[column].add(
                    slots * len(vocabularies[column]) + fast_take(code_indices, rows),
                    *row_stats,
                )
            if partition_encoding:
                unique_codes, code_indices = partition_encoding
                keys, *sums = _sum_by_key(
                    slots * len(unique_codes) + fast_take(code_indices, rows),
                    *row_stats,
                )
                partition_sums.append(
                    (
                        keys // len(unique_codes),
                        unique_codes[keys % len(unique_codes)],
                        *sums,
                    )
                )
        for column, accumulator in accumulators.items():
            keys, *sums = accumulator.cells()
            slots, code_indices = np.divmod(keys, len(vocabularies[column]))
            yield _to_output_columns(
                open_nodes, column, slots, vocabularies[column][code_indices], *sums
            )
        if partition_sums:
            candidates = list(map(np.concatenate, zip(*partition_sums)))
            selected = (
                _best_split_candidates(
                    candidates[0], *candidates[2:], node_sums, *min_rows
                )
                if levels
                else slice(None)
            )
            yield _to_output_columns(
                open_nodes, partition_column, *(array[selected] for array in candidates)
            )


class _CellAccumulator:
    """Accumulates row counts and complex (weight, total) sums by key: dense for small key spaces, otherwise sparse."""

    def __init__(self, size: int):
        self.is_dense = size <= _MAX_DENSE_CELLS
        self.parts = []
        self.rows, self.sums = np.zeros(size * self.is_dense), np.zeros(
            size * self.is_dense, complex
        )

    def add(self, keys: np.ndarray, row_counts: np.ndarray, sums: np.ndarray) -> None:
        if self.is_dense:
            np.add.at(self.rows, keys, row_counts)
            np.add.at(self.sums, keys, sums)
        else:
            self.parts.append(_sum_by_key(keys, row_counts, sums))

    def cells(self) -> tuple[np.ndarray, ...]:
        if self.parts:
            return _sum_by_key(*map(np.concatenate, zip(*self.parts)))
        keys = np.flatnonzero(self.rows > 0)
        return keys, self.rows[keys], self.sums[keys]


def _route(
    tree_index: int, levels: Sequence[np.ndarray]
) -> tuple[list[tuple], np.ndarray, np.ndarray | None]:
    """Return per-level routing tables (column, code range, first child), the open nodes and their ``SUM_FIELDS``."""
    routing_tables = []
    nodes = np.array([tree_index])
    node_sums = None
    for depth, level in enumerate(levels):
        splits = level[level["node"] >> depth == tree_index]
        # An extra sentinel slot on each level collects the rows whose node was not split.
        columns, min_codes, max_codes, first_children = routing_table = np.zeros(
            (4, len(nodes) + 1), np.int64
        )
        min_codes[:], max_codes[:], first_children[:] = (
            _CODE_LIMITS.min,
            _CODE_LIMITS.max,
            2 * len(splits),
        )
        split_slots = np.searchsorted(nodes, splits["node"])
        columns[split_slots], max_codes[split_slots], first_children[split_slots] = (
            splits["column"],
            splits["code"],
            2 * np.arange(len(splits)),
        )
        min_codes[split_slots] = np.where(
            splits["column"] == NUMERIC_COLUMN, _CODE_LIMITS.min, splits["code"]
        )
        routing_tables.append(routing_table)
        nodes = (2 * splits["node"][:, None] + [0, 1]).ravel()
        child_sums = (
            (splits[name], splits[f"node_{name}"] - splits[name]) for name in SUM_FIELDS
        )
        node_sums = np.array(
            [np.column_stack(sibling_sums).ravel() for sibling_sums in child_sums]
        )
    return routing_tables, nodes, node_sums


def _route_to_open_nodes(
    codes: np.ndarray, rows: np.ndarray, routing_tables: Sequence[tuple]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the rows that reach an open node and, for each, that node's index among the open nodes."""
    slots = np.zeros(len(rows), int)
    for columns, min_codes, max_codes, first_children in routing_tables:
        row_codes = fast_take(
            codes.ravel(), fast_take(columns * codes.shape[1], slots) + rows
        )
        slots = fast_take(first_children, slots) + (
            (row_codes < fast_take(min_codes, slots))
            | (row_codes > fast_take(max_codes, slots))
        )
    in_open_node = slots < routing_tables[-1][-1][-1] if routing_tables else slice(None)
    return rows[in_open_node], slots[in_open_node]


def _best_split_candidates(
    slots: np.ndarray,
    row_counts: np.ndarray,
    sums: np.ndarray,
    node_sums: np.ndarray,
    min_split: int,
    min_leaf: int,
) -> np.ndarray:
    """Return the indices of valid indicator splits with the highest gain in their node, within rounding tolerance."""
    node_row_counts = node_sums[0][slots]
    valid_indices = np.flatnonzero(
        (node_row_counts >= min_split)
        & (np.minimum(row_counts, node_row_counts - row_counts) >= max(min_leaf, 1))
    )
    slots = slots[valid_indices]
    weight = sums.real[valid_indices]
    total = sums.imag[valid_indices]
    node_weight = node_sums[1][slots]
    node_total = node_sums[2][slots]
    mean_diff = total / weight - (node_total - total) / (node_weight - weight)
    gains = mean_diff**2 * weight * (node_weight - weight) / node_weight
    best_gains = np.zeros(node_sums.shape[1])
    np.maximum.at(best_gains, slots, gains)
    return valid_indices[gains > best_gains[slots] * (1 - 1e-5)]


def _to_output_columns(
    open_nodes: np.ndarray,
    column: int,
    slots: np.ndarray,
    codes: np.ndarray,
    row_counts: np.ndarray,
    sums: np.ndarray,
) -> dict[str, np.ndarray]:
    key_columns = {
        "node": open_nodes[slots],
        "column": np.full(len(slots), column),
        "code": codes,
    }
    return key_columns | dict(
        zip(
            SUM_FIELDS,
            (row_counts.astype(np.int64), sums.real.copy(), sums.imag.copy()),
        )
    )


def _build_vocabulary(chunks: Iterable[np.ndarray]) -> np.ndarray:
    return np.sort(pa.chunked_array(list(chunks)).unique().to_numpy())


def _index_codes(vocabulary: np.ndarray, codes: np.ndarray) -> np.ndarray:
    return (
        pc.index_in(pa.array(codes), pa.array(vocabulary))
        .to_numpy()
        .astype(np.min_scalar_type(len(vocabulary)))
    )


def _sum_by_key(
    keys: np.ndarray, row_counts: np.ndarray, sums: np.ndarray
) -> tuple[np.ndarray, ...]:
    unique_keys, group_indices = _factorize(keys)
    group_sums = np.zeros(len(unique_keys), complex)
    np.add.at(group_sums, group_indices, sums)
    return unique_keys, np.bincount(group_indices, row_counts), group_sums


def _factorize(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique keys and inverse indices, avoiding a sort when the key range is narrow."""
    if not len(keys) or np.ptp(keys) > 4 * len(keys):
        return np.unique(keys, return_inverse=True)
    offsets = keys - keys.min()
    is_present = np.bincount(offsets) > 0
    return np.flatnonzero(is_present) + keys.min(), (np.cumsum(is_present) - 1)[offsets]
