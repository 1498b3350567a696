"""Compact storage of large training sets as blocks of bin indices.

MLlib caches several objects per row and reconverts all rows on every fit. Here a feature value takes 1-2 bytes.
As in MLlib, each distinct quantized value is a bin, and thresholds are the midpoints between adjacent values.
Each block is dictionary-encoded independently, so the input is scanned only once, before the bins are known.
"""

import math
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import array, col, collect_set, explode, posexplode, xxhash64

from shelfcast.functions.numbers import total
from shelfcast.models.encoding import LABEL_COLUMN, FeatureEncoding
from shelfcast.models.kernels.tree_growth import (
    LEAF_EDGE,
    TreeParams,
    get_tree_links,
    fast_take,
)
from shelfcast.models.trees import ArrayTrees
from shelfcast.reporting import collect_metrics
from shelfcast.sources.workspace import materialize

_BATCHES_PER_BLOCK = 3

# Limit rows per file: Spark reads thousands of rows at once, and each row here is an entire block.
_BLOCKS_PER_FILE = 32


@dataclass(frozen=True)
class BinnedRows:
    """A training set of ``size`` rows stored in blocks, with the bin ``thresholds`` of each feature.

    ``spread`` is the minimum number of tasks to distribute the rows over when a fit has no other parallelism.
    """

    table: DataFrame
    size: int
    thresholds: list[np.ndarray]
    spread: int = 1

    @classmethod
    def build(
        cls,
        df: DataFrame,
        encoding: FeatureEncoding,
        keys: Sequence[str],
        thresholds: list[np.ndarray] | None = None,
    ) -> "BinnedRows":
        """Encode and bin ``df``, computing thresholds unless provided. Each row keeps a hash of its key columns."""
        encoded_df, input_cols = encoding.with_inputs(df)
        encoded_df = encoded_df.select(
            xxhash64(*keys).alias("identity"),
            col(LABEL_COLUMN).cast("double"),
            *input_cols,
        )
        return cls.of_inputs(encoded_df, input_cols, thresholds)

    @classmethod
    def of_inputs(
        cls,
        encoded_df: DataFrame,
        input_cols: Sequence[str],
        thresholds: list[np.ndarray] | None = None,
    ) -> "BinnedRows":
        """Like ``build``, but for already encoded rows with a label and an ``identity`` column.

        Only the distinct quantized values are collected to the driver.
        """

        def dictionary_encode(values: pa.ChunkedArray) -> dict:
            dict_array = values.combine_chunks().dictionary_encode()
            indices = dict_array.indices.to_numpy().astype(
                np.min_scalar_type(len(dict_array.dictionary))
            )
            return {
                "places": indices.tobytes(),
                "steps": dict_array.dictionary.to_pylist(),
            }

        def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in map(
                pa.Table.from_batches, batched(batches, _BATCHES_PER_BLOCK)
            ):
                labels = np.asarray_chkfinite(block[LABEL_COLUMN].to_numpy())
                row_hashes = block["identity"].to_numpy()
                block_fields = {
                    "size": len(block),
                    "labels": labels.tobytes(),
                    "identities": row_hashes.tobytes(),
                }
                yield pa.RecordBatch.from_pylist(
                    [
                        {name: dictionary_encode(block[name]) for name in input_cols}
                        | block_fields
                    ]
                )

        features_ddl = "".join(
            f"{name} struct<places: binary, steps: array<double>>, "
            for name in input_cols
        )
        blocks = encoded_df.mapInArrow(
            pack_blocks, features_ddl + "size bigint, labels binary, identities binary"
        )
        materialized_df = materialize(blocks, maxRecordsPerFile=_BLOCKS_PER_FILE)
        num_rows = collect_metrics(materialized_df, size=total("size"))["size"]
        return cls(
            materialized_df,
            num_rows,
            (
                _compute_bin_thresholds(materialized_df, input_cols)
                if thresholds is None
                else thresholds
            ),
        )

    def without(self, drop_indices: Collection[int]) -> "BinnedRows":
        """Return a copy without the features at the given indices."""
        table = self.table.drop(*(self.table.columns[i] for i in drop_indices))
        thresholds = [
            edges for i, edges in enumerate(self.thresholds) if i not in drop_indices
        ]
        return replace(self, table=table, thresholds=thresholds)

    def blocks(self, rows_per_task: int, min_tasks: int = 2) -> RDD:
        """Return an RDD of (bin codes, labels, row hashes) per block.

        Blocks are evenly repartitioned so that each task gets at most roughly ``rows_per_task`` rows.
        """
        code_dtype = _bin_code_dtype(self.thresholds)
        thresholds = self.thresholds

        def unpack_block(block: Row) -> tuple:
            codes = np.empty((len(thresholds), block.size), code_dtype)
            for feature_codes, edges, (indices, dictionary) in zip(
                codes, thresholds, block
            ):
                feature_codes[:] = fast_take(
                    np.searchsorted(edges, dictionary),
                    np.frombuffer(indices, np.min_scalar_type(len(dictionary))),
                )
            return (
                codes,
                np.frombuffer(block.labels),
                np.frombuffer(block.identities, np.int64),
            )

        repartitioned_df = self.table.repartition(
            min_tasks * max(math.ceil(self.size / rows_per_task / min_tasks), 1)
        )
        return repartitioned_df.rdd.map(unpack_block)

    def rules(
        self,
        max_depth: int,
        min_leaf: int = 1,
        features_per_split: str = "all",
        seed: int = 0,
    ) -> TreeParams:
        """Build tree parameters for this dataset. ``features_per_split`` follows MLlib's ``featureSubsetStrategy``."""
        num_features = len(self.thresholds)
        strategy = features_per_split.lower()
        subset_sizes = {
            "all": num_features,
            "sqrt": num_features**0.5,
            "log2": math.log2(num_features),
            "onethird": num_features / 3,
            "auto": num_features / 3,
        }
        subset_size = (
            subset_sizes[strategy]
            if strategy in subset_sizes
            else int(strategy) if strategy.isdigit() else float(strategy) * num_features
        )
        num_bins = tuple(len(edges) + 1 for edges in self.thresholds)
        return TreeParams(
            num_bins, max_depth, max(min_leaf, 1), max(math.ceil(subset_size), 1), seed
        )

    def regressor(
        self, trees: Sequence[np.ndarray], weights: Sequence[float]
    ) -> ArrayTrees:
        """Convert trees trained on these bins into a weighted-sum ensemble that scores feature vectors."""
        edges = np.concatenate([*self.thresholds, [np.inf]])
        feature_offsets = np.cumsum([0, *map(len, self.thresholds)])
        tree_arrays = []
        importances = np.zeros(len(self.thresholds))
        for tree, weight in zip(trees, weights, strict=True):
            split_features, split_bins, left_children, depth = get_tree_links(tree)
            thresholds = edges[
                np.where(
                    split_bins == LEAF_EDGE,
                    -1,
                    feature_offsets[split_features] + split_bins,
                )
            ]
            tree_arrays.append(
                (
                    split_features.astype(np.int32),
                    thresholds,
                    left_children.astype(np.int32),
                    depth,
                    weight * tree["value"],
                )
            )
            importances += np.bincount(
                split_features, tree["gain"], len(importances)
            ) / (tree["gain"].sum() or 1)
        return ArrayTrees(tree_arrays, importances / (importances.sum() or 1))


@contextmanager
def cached(blocks: RDD) -> Iterator[RDD]:
    """Eagerly persist the blocks for iterative training and unpersist them on exit."""
    try:
        blocks.persist(StorageLevel.MEMORY_AND_DISK).count()
        yield blocks
    finally:
        blocks.unpersist()


def _compute_bin_thresholds(
    blocks: DataFrame, input_cols: Sequence[str]
) -> list[np.ndarray]:
    dictionaries_df = blocks.select(
        posexplode(array(*(f"{name}.steps" for name in input_cols))).alias(
            "position", "steps"
        )
    )
    values_by_feature = dictionaries_df.select(
        "position", explode("steps").alias("step")
    ).groupBy("position")
    distinct_values = (
        np.unique(values)
        for _, values in sorted(values_by_feature.agg(collect_set("step")).collect())
    )
    return [(values[:-1] + values[1:]) / 2 for values in distinct_values]


def _bin_code_dtype(thresholds: Sequence[np.ndarray]) -> np.dtype:
    return np.min_scalar_type(max(map(len, thresholds)))
