"""Connected components by alternating large-star and small-star steps (Kiveris et al. 2014).

Each step aggregates a minimum per node and joins it back. Neither operation collects adjacency lists,
so components can be arbitrarily large, and a chain of n nodes takes about log n rounds. Before each
round, every task contracts its local edges, which greatly reduces the number of rounds.
"""

import math
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from shelfcast.operators.joins import lookup_join
from shelfcast.sources.workspace import materialize


def connected_components(pairs: DataFrame, edges_per_task: int = 500_000) -> DataFrame:
    """Map each ``doc_id`` in a two-column edge list to ``component_id``, the smallest id in its component.

    The smallest id of each component gets no row. Edges with a null endpoint are ignored. Each task
    holds about ``edges_per_task`` edges at a time; this setting does not affect the result.
    """
    edges = _contract_and_materialize(
        pairs, greatest(*pairs.columns), least(*pairs.columns), edges_per_task
    )
    while not _is_star_forest(edges):
        min_neighbors = edges.groupBy(col("high").alias("low")).agg(
            F.min("low").alias("lower")
        )
        edges = lookup_join(edges, min_neighbors, ["low"]).select(
            "high", coalesce("lower", "low").alias("low")
        )
        edges = lookup_join(
            edges, edges.groupBy("high").agg(F.min("low").alias("lowest")), ["high"]
        )
        new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
        edges = _contract_and_materialize(
            edges, new_high, col("lowest"), edges_per_task
        )
    return edges.toDF("doc_id", "component_id")


def _contract_and_materialize(
    df: DataFrame, high: Column, low: Column, edges_per_task: int
) -> DataFrame:
    edges = materialize(
        df.select(high.alias("high"), low.alias("low")).filter("high > low").distinct()
    )
    coalesced = edges.coalesce(max(math.ceil(edges.count() / edges_per_task), 1))
    return materialize(
        coalesced.mapInArrow(
            lambda batches: _contract_edges(batches, edges_per_task),
            "high long, low long",
        )
    )


def _contract_edges(
    batches: Iterable[pa.RecordBatch], edges_per_task: int
) -> Iterator[pa.RecordBatch]:
    """Use union-find to replace each chunk of edges with star graphs that have the same connectivity."""
    parents = {}

    def find_root(node: int) -> int:
        while node in parents:
            parents[node] = parents.get(parents[node], parents[node])
            node = parents[node]
        return node

    def flush_star_edges() -> pa.RecordBatch:
        nodes = list(parents)
        roots = list(map(find_root, nodes))
        parents.clear()
        return pa.record_batch(
            {"high": pa.array(nodes, pa.int64()), "low": pa.array(roots, pa.int64())}
        )

    for batch in batches:
        for edge in zip(batch["high"].to_pylist(), batch["low"].to_pylist()):
            low, high = sorted(map(find_root, edge))
            if low != high:
                parents[high] = low
            if len(parents) >= edges_per_task:
                yield flush_star_edges()
    yield flush_star_edges()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node that has a smaller neighbor has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    nodes = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("degree")
    )
    return nodes.filter("is_high = 1 AND degree > 1").isEmpty()
