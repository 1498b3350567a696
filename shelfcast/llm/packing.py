"""Bin packing of document pieces into training sequences with little padding.

Pieces are hash-partitioned into shards of bounded size, so each shard follows the corpus' length
distribution. Shards are packed independently, at a cost of about one partially filled sequence per shard.
Only lengths are passed to the solver; the remaining columns are joined back afterwards.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    transform,
    unhex,
)

from shelfcast.llm.arrays import expand_group_sizes, offsets
from shelfcast.llm.bin_completion import pack_sizes
from shelfcast.llm.workers import unique_column_name, partition_by_group
from shelfcast.operators.joins import broadcast_if_small
from shelfcast.reporting import collect_metrics
from shelfcast.sources.workspace import materialize


def with_sequences(
    pieces: DataFrame,
    capacity: int,
    shard_pieces: int = 50_000,
    steps_per_piece: int = 20,
    base_steps: int = 100_000,
) -> DataFrame:
    """Assign each piece (``doc_id``, ``piece``, ``length``) a ``sequence_id`` and an ``offset`` within that sequence.

    Pieces are laid out contiguously and no sequence exceeds ``capacity``. A shard never uses more sequences
    than best-fit decreasing would. Each search for a better packing is limited to ``base_steps`` plus
    ``steps_per_piece`` per piece.

    Duplicate rows and null ids are all packed, and pieces of equal length are assigned in id order. Both
    output columns are null if the length is null or outside 1 to ``capacity``. Existing ``sequence_id`` and
    ``offset`` columns are overwritten; others are preserved. Empty input gives empty output.
    """
    row_id_col = unique_column_name(pieces, "number")
    assignment_col = unique_column_name(pieces, "place")
    indexed_pieces = materialize(
        pieces.withColumn(row_id_col, monotonically_increasing_id())
    )
    valid_pieces = indexed_pieces.select(
        col(row_id_col).alias("number"), "doc_id", "piece", "length"
    )
    valid_pieces = valid_pieces.filter(col("length").between(1, capacity))
    num_pieces = collect_metrics(valid_pieces, rows=count("*"))["rows"]
    num_shards = max(math.ceil(num_pieces / shard_pieces), 1)
    shard_id = pmod(F.hash(coalesce("doc_id", "number"), "piece"), lit(num_shards))
    assignments = partition_by_group(
        valid_pieces.withColumn("shard", shard_id), "shard", num_shards
    ).applyInArrow(
        lambda shard: _pack_shard(
            shard, capacity, base_steps + steps_per_piece * len(shard)
        ),
        "number long, sequence_id long, offset long",
    )
    assignments = assignments.select(
        col("number").alias(row_id_col),
        struct("sequence_id", "offset").alias(assignment_col),
    )
    packed_pieces = indexed_pieces.join(
        broadcast_if_small(assignments, num_pieces), row_id_col, "left"
    )
    return packed_pieces.withColumns(
        {name: col(assignment_col)[name] for name in ("sequence_id", "offset")}
    ).drop(row_id_col, assignment_col)


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one training row per ``sequence_id``, with its ``length`` and token ``ids``.

    ``documents`` lists each piece's ``offset``, ``length``, ``doc_id`` and ``start`` in order, from which
    attention masks and position ids can be derived. Each group is one sequence, so its size is bounded by the
    capacity. Unassigned pieces and other columns are dropped, and empty input gives empty output.
    """
    parts = sort_array(
        collect_list(struct("offset", "length", "doc_id", "start", "ids"))
    )
    return (
        packed_pieces.filter(isnotnull("sequence_id"))
        .groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), parts.alias("parts"))
        .select(
            "sequence_id",
            "length",
            unhex(
                array_join(transform("parts", lambda part: F.hex(part["ids"])), "")
            ).alias("ids"),
            transform("parts", lambda part: part.dropFields("ids")).alias("documents"),
        )
    )


def _pack_shard(shard: pa.Table, capacity: int, max_steps: int) -> pa.Table:
    shard = shard.sort_by(
        [(name, "ascending") for name in ("length", "doc_id", "piece", "number")]
    )
    bins = pack_sizes(shard["length"].to_pylist(), capacity, max_steps)
    sizes = np.concatenate(bins)
    sequence_idx, positions = expand_group_sizes(
        np.array([len(items) for items in bins])
    )
    slot_starts = offsets(sizes)[:-1]
    # Pieces and slots are both sorted by length, so each piece lines up with a slot of the same size.
    slots = np.argsort(sizes, kind="stable")
    return pa.table(
        {
            "number": shard["number"],
            "sequence_id": (shard["shard"][0].as_py() << 32) + sequence_idx[slots],
            "offset": slot_starts[slots] - slot_starts[slots - positions[slots]],
        }
    )
