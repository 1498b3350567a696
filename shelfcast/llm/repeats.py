"""Exact substring deduplication across documents, using a distributed suffix array.

A *window* is a substring of the minimum length that counts as a duplicate. Equal windows have the same
anchor (minimizer hash), so the suffix array can be partitioned by anchor into independent buckets.
Documents are hash-partitioned into shards of bounded size, which make two round trips to the buckets:

1. A shard sends each distinct anchor as a four-byte tag and gets back those that occur more than once.
   Text without a shared anchor, which is most of a corpus, cannot be a duplicate.
2. It sends each distinct segment around those anchors, with the id of the first document containing it.
   The bucket sorts the suffixes and returns the windows fully covered by their longest previous factor.

A bucket receives a passage once per shard, however often it is duplicated. An anchor with very many
distinct segments is a hot key (``crowded``), so its windows are partitioned individually to avoid skew.
"""

import math
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, pmod, xxhash64

from shelfcast.llm.arrays import (
    to_list_array,
    split_by_budget,
    expand_group_sizes,
    offsets,
    find_run_boundaries,
)
from shelfcast.llm.suffix_arrays import find_anchored_segments, longest_previous_factors
from shelfcast.llm.workers import partition_by_group
from shelfcast.reporting import collect_metrics

# Each message row batches all data for one (sender, receiver) pair as parallel arrays.
_ANCHORS_SCHEMA = "receiver int, sender int, tag array<int>, variants array<int>"
_SHARED_ANCHORS_SCHEMA = (
    "receiver int, sender int, tag array<int>, crowded array<boolean>"
)
_SEGMENTS_SCHEMA = "receiver int, sender int, part array<tinyint>, position array<long>, windows array<tinyint>, text binary"
_REPEATS_SCHEMA = "receiver int, sender int, repeated array<int>"
_RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"

_ROW_OVERHEAD_BYTES = 32
_MAX_POSITION = np.iinfo(np.int64).max


def remove_duplicate_substrings(
    docs: DataFrame,
    length: int = 50,
    shard_bytes: int = 8 << 20,
    max_variants: int = 2_000,
) -> DataFrame:
    """Remove every substring of ``length`` UTF-8 bytes that also occurs in a document with a smaller id.

    Returns, per row, ``doc_id``, ``n_bytes``, the maximal ``removed`` byte ranges, the ``kept`` bytes,
    and their decoded ``text``, in which partially removed characters become U+FFFD. Matches are found in
    the original input and never span documents. ``shard_bytes`` bounds task memory, at roughly twenty
    times its value, and ``max_variants`` is the threshold for hot anchors; neither affects the result.

    Null texts are treated as empty. Rows are not deduplicated against themselves or against rows with the
    same id. Null ids sort last. Other columns are ignored, and empty input gives empty output.
    """
    text = coalesce(col("text").cast("binary"), lit(b""))
    texts = docs.select(col("doc_id").cast("long"), text.alias("text"))
    total_bytes = (
        collect_metrics(
            texts, size=F.sum(F.length("text").cast("long") + _ROW_OVERHEAD_BYTES)
        )["size"]
        or 0
    )
    num_shards = max(
        math.ceil(total_bytes / shard_bytes),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    texts = texts.withColumn(
        "receiver", pmod(xxhash64("doc_id", "text"), lit(num_shards)).cast("int")
    )
    stages = _DedupStages(length, num_shards, max_variants)

    def group_by_receiver(rows: DataFrame):
        return partition_by_group(rows, "receiver", num_shards)

    # All three uses of `texts` share the same exchange, so Spark shuffles it only once.
    anchors = group_by_receiver(texts).applyInArrow(
        lambda shard: stages.name_anchors(shard), _ANCHORS_SCHEMA
    )
    shared_anchors = group_by_receiver(anchors).applyInArrow(
        lambda messages: stages.find_shared(messages), _SHARED_ANCHORS_SCHEMA
    )
    segments = (
        group_by_receiver(texts)
        .cogroup(group_by_receiver(shared_anchors))
        .applyInArrow(lambda a, b: stages.send_segments(a, b), _SEGMENTS_SCHEMA)
    )
    repeat_masks = group_by_receiver(segments).applyInArrow(
        lambda messages: stages.judge_windows(messages), _REPEATS_SCHEMA
    )
    responses = shared_anchors.unionByName(repeat_masks, allowMissingColumns=True)
    deduplicated = (
        group_by_receiver(texts)
        .cogroup(group_by_receiver(responses))
        .applyInArrow(lambda a, b: stages.cut_repeats(a, b), _RESULT_SCHEMA)
    )
    return deduplicated.withColumn("text", make_valid_utf8(col("kept").cast("string")))


class _Shard:
    """A shard's concatenated texts, sorted so that the layout is independent of input row order."""

    def __init__(self, rows: pa.Table):
        rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.ids = rows["doc_id"]
        self.positions = self.ids.fill_null(_MAX_POSITION).to_numpy()
        self.data, self.bounds = _flatten_binary_array(rows["text"].combine_chunks())


class _CandidateSegments(NamedTuple):
    """A shard's distinct segments around shared anchors, sorted by bucket, and their occurrences."""

    segments: pa.Array
    addresses: np.ndarray
    first_positions: np.ndarray
    occurrences: np.ndarray
    starts: np.ndarray
    windows: np.ndarray
    positions: np.ndarray


@dataclass(frozen=True)
class _DedupStages:
    """The per-shard and per-bucket deduplication stages, in execution order."""

    length: int
    buckets: int
    max_variants: int

    def name_anchors(self, rows: pa.Table) -> pa.Table:
        """Emit each distinct anchor in a shard, with an upper bound on its distinct segments, or 0 if it occurs once."""
        shard = _Shard(rows)
        segments = find_anchored_segments(shard.data, shard.bounds, self.length)
        addresses = self._addresses(segments.anchors)
        order = np.argsort(addresses)
        addresses = addresses[order]
        content_hashes = segments.contents[order]
        run_bounds = find_run_boundaries(addresses)
        run_starts = run_bounds[:-1]
        counts = np.diff(run_bounds)
        cumulative_mismatches = offsets(
            content_hashes
            != np.repeat(np.minimum.reduceat(content_hashes, run_starts), counts)
        )
        variants = (np.diff(cumulative_mismatches[run_bounds]) + (counts > 1)).astype(
            np.int32
        )
        return _build_messages(
            rows,
            addresses[run_starts] >> 32,
            tag=addresses[run_starts].astype(np.int32),
            variants=variants,
        )

    def find_shared(self, messages: pa.Table) -> pa.Table:
        """Send each shard its anchors in this bucket that occur more than once, flagging the hot ones."""
        senders, tags, variants = map(
            np.asarray, _unpack_messages(messages, "tag", "variants")
        )
        _, anchor_idx, shard_counts = np.unique(
            tags, return_inverse=True, return_counts=True
        )
        is_hot = (
            np.bincount(anchor_idx, np.maximum(variants - 1, 0)) > self.max_variants
        )
        is_shared = (shard_counts[anchor_idx] > 1) | (variants > 0)
        return _build_messages(
            messages,
            senders[is_shared],
            tag=tags[is_shared],
            crowded=is_hot[anchor_idx[is_shared]],
        )

    def send_segments(self, rows: pa.Table, messages: pa.Table) -> pa.Table:
        """Emit a shard's distinct segments around shared anchors, compressed, each with its first document id."""
        candidates = self._candidates(_Shard(rows), messages)
        (data, bounds), buckets = (
            _flatten_binary_array(candidates.segments),
            candidates.addresses >> 32,
        )
        partitions = candidates.addresses.astype(np.int8)
        window_counts = (np.diff(bounds) - self.length + 1).astype(np.int8)
        frames = [
            pa.compress(data[lo:hi], "zstd", asbytes=True)
            for lo, hi in pairwise(bounds[find_run_boundaries(buckets)])
        ]
        outgoing = _build_messages(
            rows,
            buckets,
            part=partitions,
            position=candidates.first_positions,
            windows=window_counts,
        )
        return outgoing.append_column("text", pa.array(frames, pa.binary()))

    def judge_windows(self, messages: pa.Table) -> pa.Table:
        """Return a bitmask per segment, in the order sent, marking the windows that occur in an earlier document."""
        senders, partitions, positions, window_counts = map(
            np.asarray, _unpack_messages(messages, "part", "position", "windows")
        )
        frames = pa.py_buffer(b"".join(messages.sort_by("sender")["text"].to_pylist()))
        data = np.frombuffer(pa.input_stream(frames, "zstd").read(), np.uint8)
        bounds = offsets(window_counts.astype(np.int64) + self.length - 1)
        order = np.argsort(partitions, kind="stable")
        repeat_masks = np.zeros(len(order), np.int32)
        for lo, hi in pairwise(find_run_boundaries(partitions[order])):
            indices = order[lo:hi]
            segment_idx, window_idx = expand_group_sizes(window_counts[indices])
            factors = longest_previous_factors(
                data,
                bounds[indices][segment_idx] + window_idx,
                positions[indices][segment_idx],
                self.length,
                floor=self.length,
            )
            repeat_masks[indices] = np.bincount(
                segment_idx, (factors == self.length) << window_idx
            )
        return _build_messages(messages, senders, repeated=repeat_masks)

    def cut_repeats(self, rows: pa.Table, messages: pa.Table) -> pa.Table:
        """Apply the bitmasks to every occurrence of each segment, and remove the duplicate windows."""
        shard = _Shard(rows)
        candidates = self._candidates(shard, messages)
        repeat_masks = _unpack_messages(messages, "repeated")[1].to_numpy()[
            candidates.occurrences
        ]
        in_later_doc = (
            candidates.positions > candidates.first_positions[candidates.occurrences]
        )
        repeat_masks = np.where(
            in_later_doc, (1 << candidates.windows) - 1, repeat_masks
        )
        is_repeat_start = np.zeros(len(shard.data), bool)
        for window_idx in range(candidates.windows.max(initial=0)):
            is_repeat_start[
                candidates.starts[repeat_masks >> window_idx & 1 == 1] + window_idx
            ] = True
        return _remove_repeated_windows(shard, is_repeat_start, self.length)

    def _addresses(self, hashes: np.ndarray) -> np.ndarray:
        """Pack a bucket into the high 32 bits and a tag into the low 32. Anchor collisions only add candidates."""
        return (
            ((hashes >> 32) % np.uint64(self.buckets)) << 32
            | hashes & np.uint64(0xFFFFFFFF)
        ).view(np.int64)

    def _candidates(self, shard: _Shard, messages: pa.Table) -> _CandidateSegments:
        segments = find_anchored_segments(shard.data, shard.bounds, self.length)
        addresses = self._addresses(segments.anchors)
        buckets, tags, is_hot = map(
            np.asarray, _unpack_messages(messages, "tag", "crowded")
        )
        match_idx = (
            pc.index_in(addresses, pa.array(buckets << 32 | tags.view(np.uint32)))
            .fill_null(-1)
            .to_numpy()
        )
        selected = np.flatnonzero(match_idx >= 0)
        is_hot = is_hot[match_idx[selected]]

        segment_idx, window_idx = expand_group_sizes(
            np.where(is_hot, segments.windows[selected], 1)
        )
        selected = selected[segment_idx]
        is_hot = is_hot[segment_idx]
        starts = segments.starts[selected] + window_idx
        window_counts = np.where(is_hot, 1, segments.windows[selected])
        positions = np.repeat(
            shard.positions, np.diff(np.searchsorted(starts, shard.bounds))
        )

        encoded = _gather_slices(
            shard.data, starts, window_counts + self.length - 1
        ).dictionary_encode()
        codes = encoded.indices.to_numpy()
        first_idx = np.unique(codes, return_index=True)[1]
        addresses = addresses[selected[first_idx]]
        needs_rehash = is_hot[first_idx]
        window_hashes = map(
            xxhash.xxh3_64_intdigest,
            encoded.dictionary.filter(needs_rehash).to_pylist(),
        )
        addresses[needs_rehash] = self._addresses(np.fromiter(window_hashes, np.uint64))
        order = np.argsort(addresses, kind="stable")
        distinct = (
            encoded.dictionary.take(order),
            addresses[order],
            positions[first_idx[order]],
        )
        return _CandidateSegments(
            *distinct, np.argsort(order)[codes], starts, window_counts, positions
        )


def _remove_repeated_windows(
    shard: _Shard, is_repeat_start: np.ndarray, length: int
) -> pa.Table:
    """Remove the windows that start at the flagged bytes, and return the shard's result rows."""
    run_starts, run_stops = (
        np.flatnonzero(np.diff(is_repeat_start, prepend=False, append=False))
        .reshape(-1, 2)
        .T
    )
    doc_idx = np.searchsorted(shard.bounds, run_starts, "right") - 1
    ends = run_stops + length - 1
    is_boundary = np.ones(len(run_starts) + 1, bool)
    is_boundary[1:-1] = (run_starts[1:] > ends[:-1]) | (doc_idx[1:] != doc_idx[:-1])
    starts = run_starts[is_boundary[:-1]]
    ends = ends[is_boundary[1:]]
    doc_idx = doc_idx[is_boundary[:-1]]

    interval_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(shard.data)
    )
    kept_bytes = shard.data[
        np.repeat(np.arange(len(interval_lengths)) % 2 == 0, interval_lengths)
    ]
    spans = pa.StructArray.from_arrays(
        [starts - shard.bounds[doc_idx], ends - shard.bounds[doc_idx]], ["start", "end"]
    )
    span_bounds = np.searchsorted(doc_idx, np.arange(len(shard.bounds)))
    return pa.table(
        {
            "doc_id": shard.ids,
            "n_bytes": np.diff(shard.bounds),
            "removed": to_list_array(spans, span_bounds),
            "kept": _to_binary_array(
                kept_bytes, shard.bounds - offsets(ends - starts)[span_bounds]
            ),
        }
    )


def _build_messages(incoming: pa.Table, receivers: np.ndarray, **columns) -> pa.Table:
    """Build one row per distinct value in the sorted ``receivers``. The sender is the receiver of ``incoming``."""
    run_bounds = find_run_boundaries(receivers)
    header = {
        "receiver": receivers[run_bounds[:-1]].astype(np.int32),
        "sender": np.full(
            len(run_bounds) - 1, incoming["receiver"][0].as_py(), np.int32
        ),
    }
    return pa.table(
        header
        | {name: to_list_array(values, run_bounds) for name, values in columns.items()}
    )


def _unpack_messages(messages: pa.Table, *column_names: str) -> tuple:
    """Return each value's sender and the flattened columns, ordered by sender and then in the order sent."""
    messages = messages.select(["sender", *column_names]).drop_null().sort_by("sender")
    list_arrays = [messages[name].combine_chunks() for name in column_names]
    senders = np.repeat(
        messages["sender"].to_numpy().astype(np.int64),
        list_arrays[0].value_lengths().to_numpy(),
    )
    return senders, *(values.flatten() for values in list_arrays)


def _flatten_binary_array(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    array = array.cast(pa.large_binary())
    bounds = np.frombuffer(
        array.buffers()[1], np.int64, len(array) + 1, 8 * array.offset
    )
    return (
        np.frombuffer(array.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def _to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(bounds), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def _gather_slices(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
    bounds = offsets(sizes)
    gathered = np.empty(bounds[-1], np.uint8)
    for lo, hi in split_by_budget(sizes, 1 << 16):
        shifts = np.repeat(starts[lo:hi] - bounds[lo:hi], sizes[lo:hi])
        gathered[bounds[lo] : bounds[hi]] = data[
            np.arange(bounds[lo], bounds[hi]) + shifts
        ]
    return _to_binary_array(gathered, bounds)
