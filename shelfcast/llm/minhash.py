"""Task-local MinHash signatures, odd sketches and exact comparison of shingle sets.

An odd sketch (Mitzenmacher, Pagh and Pham 2014) flips one bit per MinHash sample. Samples shared by
two documents cancel in the XOR of their sketches, so its popcount reflects only their differences.
The estimate gets more precise as similarity increases and costs about two bits per sample.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash

from shelfcast.llm.arrays import (
    RollingHash,
    to_list_array,
    split_by_budget,
    expand_group_sizes,
    splitmix64,
    offsets,
    matrix_to_list_array,
    find_run_boundaries,
)
from shelfcast.llm.texts import GAP, LETTER, TextBlock, Words

SIGNATURE_SCHEMA = (
    "struct<n_shingles: long, digest: binary, sketch: array<long>, bands: array<long>>"
)
TILE_KEYS = ("bucket", "first_block", "second_block")
SCREENED_SCHEMA = (
    "bucket long, first_block int, second_block int, "
    "node long, doc_id long, text_hash long, component_id long, partners array<long>"
)

_WHITE_SPACE = " \t\n\v\f\r"
_SHINGLE_BATCH_SIZE = 512
_PAIR_BATCH_SIZE = 1 << 17
_SKETCH_MARGIN_STDDEVS = 5.5


@dataclass(frozen=True)
class MinHash:
    """Matches documents whose word shingle sets have a Jaccard similarity of at least ``percent`` percent.

    With the defaults, banding and the sketch filter together miss about one in a million pairs at the
    threshold, and far fewer above it. A lower threshold needs more ``bands`` or fewer ``band_samples``.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 48
    band_samples: int = 5
    sketch_words: int = 8

    @property
    def max_sketch_distance(self) -> int:
        """The expected Hamming distance between the sketches of a pair that is a safe margin below the threshold."""
        num_samples = self.bands * self.band_samples
        num_bits = 64 * self.sketch_words
        similarity = self.percent / 100
        similarity -= _SKETCH_MARGIN_STDDEVS * math.sqrt(
            similarity * (1 - similarity) / num_samples
        )
        return math.ceil(
            num_bits
            / 2
            * (1 - math.exp(-4 * num_samples * (1 - similarity) / num_bits))
        )

    def signatures(self, texts: pa.Array) -> dict[str, pa.Array]:
        """Compute each text's shingle count, shingle set digest, odd sketch and LSH band keys."""
        num_samples = self.bands * self.band_samples
        num_bits = 64 * self.sketch_words
        sample_ids = np.arange(1, num_samples + 1, dtype=np.uint64)
        permutations = (splitmix64(sample_ids).astype(np.uint32) | 1)[:, None]
        shingle_sets = self._hashed_sets(TextBlock(texts))
        samples = np.full((len(shingle_sets), num_samples), 0xFFFFFFFF, np.uint32)
        for min_hashes, shingles in zip(samples, shingle_sets):
            for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
                batch = shingles[start : start + _SHINGLE_BATCH_SIZE].astype(np.uint32)
                np.minimum(
                    min_hashes, (permutations * batch).min(axis=1), out=min_hashes
                )

        sample_hashes = splitmix64(sample_ids << 32 | samples)
        bit_positions = (sample_hashes % np.uint64(num_bits)).astype(
            np.int64
        ) + num_bits * np.arange(len(shingle_sets))[:, None]
        parities = (
            np.bincount(bit_positions.ravel(), minlength=num_bits * len(shingle_sets))
            % 2
        )
        return {
            "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
            "digest": pa.array(
                xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets
            ),
            "sketch": matrix_to_list_array(
                np.packbits(parities).view(np.int64).reshape(len(shingle_sets), -1)
            ),
            "bands": matrix_to_list_array(
                sample_hashes.reshape(len(shingle_sets), self.bands, -1)
                .sum(axis=2)
                .view(np.int64)
            ),
        }

    def are_alike(self, left: pa.Array, right: pa.Array) -> list[bool]:
        """Return whether the exact Jaccard similarity of each pair of texts meets the threshold."""
        results = []
        cached_text = None
        right_shingles = set()
        for left_text, right_text in zip(left.to_pylist(), right.to_pylist()):
            if right_text != cached_text:
                cached_text = right_text
                right_shingles = self._shingles(right_text)
            left_shingles = self._shingles(left_text)
            results.append(
                self._reaches(
                    len(left_shingles & right_shingles),
                    len(left_shingles) + len(right_shingles),
                )
            )
        return results

    def screen(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the tile members that may match another component, with their candidate ``partners``."""
        for tiles in batches:
            sizes = tiles["members"].value_lengths().to_numpy().astype(np.int64)
            yield from (
                self._screen(tiles[lo:hi], sizes[lo:hi])
                for lo, hi in split_by_budget(sizes**2 // 2, _PAIR_BATCH_SIZE)
            )

    def confirm(self, tile: pa.Table) -> pa.Table:
        """Verify a screened tile's candidates on full shingle sets and return the edges that merge components.

        Candidates that are already in the same component are skipped.
        """
        tile = tile.sort_by("node")
        shingle_ids = defaultdict(count().__next__)
        shingle_sets = [
            np.fromiter(
                map(shingle_ids.__getitem__, self._shingles(text.as_py())), np.int32
            )
            for text in tile["text"]
        ]
        nodes = tile["node"].to_numpy()
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        old_components = tile["component_id"].to_numpy()
        new_components = old_components.copy()
        shingle_mask = np.zeros(len(shingle_ids), bool)
        for member, partners in enumerate(tile["partners"].to_pylist()):
            candidates = np.searchsorted(nodes, np.array(partners, np.int64))
            if len(
                candidates := candidates[
                    new_components[candidates] != new_components[member]
                ]
            ):
                shingle_mask[shingle_sets[member]] = True
                is_shared = shingle_mask[
                    np.concatenate(
                        [shingle_sets[candidate] for candidate in candidates]
                    )
                ]
                shingle_mask[shingle_sets[member]] = False
                intersection_sizes = np.add.reduceat(
                    is_shared, offsets(sizes[candidates])[:-1], dtype=np.int64
                )
                merged_components = new_components[
                    [
                        member,
                        *candidates[
                            self._reaches(
                                intersection_sizes, sizes[member] + sizes[candidates]
                            )
                        ],
                    ]
                ]
                new_components[np.isin(new_components, merged_components)] = (
                    merged_components.min()
                )
        return pa.table(
            {"doc_id": old_components, "component_id": new_components}
        ).filter(old_components != new_components)

    def _reaches(self, intersection_size, total_size):
        return 100 * intersection_size >= self.percent * (
            total_size - intersection_size
        )

    def _shingles(self, text: str) -> set[tuple]:
        words = text.encode().lower().split()
        return set(
            zip(
                *(words[shift:] for shift in range(min(self.shingle_words, len(words))))
            )
        )

    def _hashed_sets(self, block: TextBlock) -> list[np.ndarray]:
        words = Words(
            block,
            block.mapped(
                lambda character: GAP if character in _WHITE_SPACE else LETTER
            ),
        )
        lowercased = block.mapped(
            lambda character: ord(character) + 32 * ("A" <= character <= "Z"), np.uint32
        )
        lengths = np.clip(words.counts, 1, self.shingle_words)
        shingle_counts = words.counts - lengths + 1
        text_idx, positions = expand_group_sizes(shingle_counts)
        starts = words.bounds[text_idx] + positions
        hashes = RollingHash(words.hashes(lowercased)).between(
            starts, starts + lengths[text_idx]
        )
        return [
            text_hashes[find_run_boundaries(text_hashes)[:-1]]
            for text_hashes in map(
                np.sort, np.split(hashes, offsets(shingle_counts)[1:-1])
            )
        ]

    def _screen(self, tiles: pa.RecordBatch, sizes: np.ndarray) -> pa.RecordBatch:
        members = tiles["members"].flatten()
        nodes, components, blocks, set_sizes = (
            members.field(name).to_numpy()
            for name in ("node", "component_id", "block", "n_shingles")
        )
        sketches, bands = (
            members.field(name).flatten().to_numpy().reshape(len(members), -1)
            for name in ("sketch", "bands")
        )
        tile_idx, positions = expand_group_sizes(sizes)
        buckets, first_blocks, second_blocks = (
            tiles[name].to_numpy()[tile_idx] for name in TILE_KEYS
        )
        left_idx, pair_offsets = expand_group_sizes(sizes[tile_idx] - positions - 1)
        right_idx = left_idx + 1 + pair_offsets
        predicates = (
            lambda a, b: components[a] != components[b],
            lambda a, b: blocks[a] + blocks[b] == first_blocks[a] + second_blocks[a],
            lambda a, b: self._reaches(
                np.minimum(set_sizes[a], set_sizes[b]), set_sizes[a] + set_sizes[b]
            ),
            lambda a, b: np.bitwise_count(
                (sketches[a] ^ sketches[b]).view(np.uint64)
            ).sum(axis=1)
            <= self.max_sketch_distance,
            # A pair can collide in many buckets, so compare it only in the bucket of its first shared band.
            lambda a, b: bands[a, (bands[a] == bands[b]).argmax(axis=1)] == buckets[a],
        )
        for predicate in predicates:
            keep_mask = predicate(left_idx, right_idx)
            left_idx = left_idx[keep_mask]
            right_idx = right_idx[keep_mask]
        candidate_idx = np.union1d(left_idx, right_idx)
        columns = {
            name: tiles[name].take(tile_idx[candidate_idx]) for name in TILE_KEYS
        }
        columns |= {
            name: members.field(name).take(candidate_idx)
            for name in ("node", "doc_id", "text_hash", "component_id")
        }
        partners = to_list_array(
            nodes[right_idx],
            np.append(np.searchsorted(left_idx, candidate_idx), len(left_idx)),
        )
        return pa.record_batch(columns | {"partners": partners})
