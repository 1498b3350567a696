"""Route a block of rows through many trees using bitmasks, 64 rows per word.

Trees with the same binning often share split conditions, so each is evaluated once per block, with one bit per row.
A node's bitmask is its parent's bitmask intersected with the split outcome. The cost scales with the number of
nodes, so bitmasks are only used for the top levels and ``route_to_leaves`` handles the remaining ones.
"""

from collections.abc import Iterable

import numpy as np

from shelfcast.models.kernels.tree_growth import route_to_leaves, fast_take

# A row's path through this many levels fits in one byte.
_MAX_BITMASK_LEVELS = 8


class LeafRouter:
    """Routes rows to leaves in several trees, each in the format returned by ``get_tree_links``."""

    def __init__(self, trees: Iterable[tuple]):
        self.questions: dict[tuple, int] = {}
        self.routes = [self._route(*links) for links in trees]

    def answers(self, rows: np.ndarray) -> np.ndarray:
        """Return a bitmask of the rows that go right for each split condition."""
        bitmasks = np.zeros(
            (len(self.questions), (rows.shape[1] + 63) // 64), np.uint64
        )
        for bitmask, (column, threshold) in zip(bitmasks, self.questions):
            bits = np.packbits(rows[column] > threshold)
            bitmask.view(np.uint8)[: len(bits)] = bits
        return bitmasks

    def look_up(
        self,
        position: int,
        node_values: np.ndarray,
        rows: np.ndarray,
        answers: np.ndarray,
    ) -> np.ndarray:
        """Return the entry of ``node_values`` for each row's leaf in the tree at ``position``."""
        levels, node_by_path, (*_, remaining_depth) = self.routes[position]
        if remaining_depth:
            return fast_take(node_values, self.leaves(position, rows, answers))
        return fast_take(
            node_values[node_by_path], _turns(levels, answers)[: rows.shape[1]]
        )

    def leaves(
        self, position: int, rows: np.ndarray, answers: np.ndarray
    ) -> np.ndarray:
        """Return each row's leaf index in the tree at ``position``."""
        levels, node_by_path, (columns, thresholds, left_children, remaining_depth) = (
            self.routes[position]
        )
        nodes = fast_take(node_by_path, _turns(levels, answers)[: rows.shape[1]])
        return (
            route_to_leaves(
                (
                    columns.astype(int),
                    thresholds,
                    left_children.astype(int),
                    remaining_depth,
                ),
                rows,
                nodes,
            )
            if remaining_depth
            else nodes
        )

    def _route(
        self,
        columns: np.ndarray,
        thresholds: np.ndarray,
        left_children: np.ndarray,
        depth: int,
    ) -> tuple:
        """Return each level's split nodes and condition IDs, a path-to-node lookup, and the links for deeper levels."""
        nodes = np.array([0])
        path_bits = np.array([0])
        node_by_path = np.zeros(1 << _MAX_BITMASK_LEVELS, int)
        levels = []
        for level in range(min(depth, _MAX_BITMASK_LEVELS)):
            split_indices = np.flatnonzero(left_children[nodes] != nodes)
            nodes = nodes[split_indices]
            path_bits = path_bits[split_indices]
            conditions = zip(columns[nodes].tolist(), thresholds[nodes].tolist())
            condition_ids = [
                self.questions.setdefault(condition, len(self.questions))
                for condition in conditions
            ]
            levels.append((split_indices, np.array(condition_ids, int)))
            nodes = np.append(left_children[nodes], left_children[nodes] + 1)
            path_bits = np.append(path_bits, path_bits + (1 << level))
            node_by_path[path_bits] = nodes
        return (
            levels,
            node_by_path,
            (columns, thresholds, left_children, depth - len(levels)),
        )


def _turns(levels: list[tuple], answers: np.ndarray) -> np.ndarray:
    """Encode each row's path as a byte in which bit n is set if the row goes right at level n."""
    num_words = answers.shape[1]
    node_masks = np.full((1, num_words), 2**64 - 1, np.uint64)
    bit_planes = np.zeros((len(levels) or 1, num_words), np.uint64)
    for bit_plane, (split_indices, condition_ids) in zip(bit_planes, levels):
        left, right = child_masks = np.empty(
            (2, len(split_indices), num_words), np.uint64
        )
        node_masks.take(split_indices, 0, left, "wrap")
        answers.take(condition_ids, 0, right, "wrap")
        right &= left
        left ^= right
        np.bitwise_or.reduce(right, out=bit_plane)
        node_masks = child_masks.reshape(2 * len(split_indices), num_words)
    unpacked = np.unpackbits(bit_planes.view(np.uint8), axis=1).view(np.uint64)
    unpacked <<= np.arange(len(bit_planes), dtype=np.uint64)[:, None]
    return np.bitwise_or.reduce(unpacked).view(np.uint8)
