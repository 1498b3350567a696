"""Near-duplicate detection using MinHash LSH, odd sketches and exact verification.

One pass materializes every document's signature; texts are re-read only for pairs that pass the odd
sketch filter. Edges are then found in three steps, so a duplicate group is never expanded into all its pairs:

1. Documents with identical shingle sets are linked to the first one, which represents the group.
2. Every member of an LSH bucket is compared with the bucket's first member, the pivot. This resolves a
   near-duplicate group of any size with a few comparisons per document.
3. In buckets that still contain multiple components, all cross-component pairs are screened in tiles
   of bounded size. The bucket's largest component is never compared with itself.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zip_with,
)

from shelfcast.llm.components import connected_components
from shelfcast.llm.minhash import SCREENED_SCHEMA, SIGNATURE_SCHEMA, TILE_KEYS, MinHash
from shelfcast.llm.texts import make_block_udf, sanitize_text
from shelfcast.llm.workers import unique_column_name
from shelfcast.operators.joins import broadcast_if_small, lookup_join
from shelfcast.reporting import collect_metrics
from shelfcast.sources.workspace import materialize

# The id of a materialized signature row, plus the join keys back to its source text.
_ROW_KEYS = ("node", "doc_id", "text_hash")


def find_near_duplicate_groups(
    docs: DataFrame, method: MinHash = MinHash(), block_size: int = 256
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the row's connected component, and ``kept`` is true when it
    equals ``doc_id``.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle counts as one
    shingle; null and blank texts have none and match nothing. Every edge is verified on the full shingle
    sets. A tile holds about twice ``block_size`` documents; this setting does not affect the result.

    Rows that share an id are treated as one document, which matches if any of its texts does. Rows with a
    null id are not compared and are kept with a null component. Other columns are ignored, and empty input
    gives empty output.
    """
    texts = docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    texts = texts.withColumn("text_hash", xxhash64("text"))
    with_signatures = texts.withColumn(
        "signature", make_block_udf(method.signatures, SIGNATURE_SCHEMA)("text")
    )
    signatures = materialize(
        with_signatures.select(
            monotonically_increasing_id().alias("node"),
            "doc_id",
            "text_hash",
            "signature.*",
        )
    )
    search = _SimilaritySearch(
        texts, signatures.filter("n_shingles > 0 AND doc_id IS NOT NULL"), method
    )

    duplicates = search.equal_sets()
    members = search.bucket_members(duplicates)
    components = connected_components(
        duplicates.select("doc_id", "first_id").union(search.pivot_links(members))
    )
    candidates = search.screen_tiles(
        _with_component_id(members, components), block_size
    )
    if not candidates.isEmpty():
        components = connected_components(
            components.union(search.tile_links(candidates))
        )
    groups = _with_component_id(signatures.select("doc_id", "n_shingles"), components)
    return groups.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def remove_near_duplicates(docs: DataFrame, **kwargs) -> DataFrame:
    """Return the rows that ``find_near_duplicate_groups`` marks as kept, with their values unchanged.

    Rows with the same non-null id and the same text are deduplicated.
    """
    join_key = unique_column_name(docs)
    id_counts = (
        find_near_duplicate_groups(docs, **kwargs)
        .groupBy(col("doc_id").alias(join_key), "kept")
        .count()
    )
    duplicate_ids = materialize(id_counts.filter("NOT kept OR count > 1"))
    metrics = collect_metrics(duplicate_ids, rows=count("*"), repeated=count_if("kept"))

    def join_docs(ids: DataFrame, how: str) -> DataFrame:
        return docs.join(
            broadcast_if_small(ids.select(join_key), metrics["rows"]),
            col("doc_id") == col(join_key),
            how,
        )

    deduplicated = join_docs(duplicate_ids, "left_anti")
    if metrics["repeated"]:
        deduplicated = deduplicated.union(
            join_docs(duplicate_ids.filter("kept"), "left_semi").dropDuplicates(
                ["doc_id", "text"]
            )
        )
    return deduplicated


class _SimilaritySearch:
    """The steps that find edges between similar documents. A ``node`` identifies a materialized signature row."""

    def __init__(self, texts: DataFrame, signatures: DataFrame, method: MinHash):
        self.texts = texts
        self.signatures = signatures
        self.method = method

    def equal_sets(self) -> DataFrame:
        """Return each ``node`` and ``doc_id`` with a duplicate shingle set, and the ``first_id`` that has that set."""
        digests = self.signatures.select("node", "doc_id", "digest")
        representatives = digests.groupBy("digest").agg(
            F.min(struct("doc_id", "node")).alias("first"), _count_as("size")
        )
        duplicates = lookup_join(
            digests, representatives.filter("size > 1"), ["digest"]
        ).filter("node != first.node")
        return materialize(
            duplicates.select("node", "doc_id", col("first.doc_id").alias("first_id"))
        )

    def bucket_members(self, duplicates: DataFrame) -> DataFrame:
        """Return the members of each bucket with multiple distinct shingle sets, with its smallest node as ``pivot``."""
        distinct_signatures = self.signatures.join(
            _count_and_maybe_broadcast(duplicates), "node", "left_anti"
        )
        banded = distinct_signatures.select(
            "node", "doc_id", explode("bands").alias("bucket")
        )
        buckets = banded.groupBy("bucket").agg(
            F.min("node").alias("pivot"), _count_as("size")
        )
        pivots = materialize(buckets.filter("size > 1").drop("size"))
        return materialize(
            lookup_join(banded, _count_and_maybe_broadcast(pivots), ["bucket"]).dropna(
                subset="pivot"
            )
        )

    def pivot_links(self, members: DataFrame) -> DataFrame:
        """Return (member id, pivot id) edges. The member id is null for candidates that fail exact verification."""
        pairs = members.filter("node != pivot").select("node", "pivot").distinct()
        pairs = _join_node_and_pivot(
            pairs, self.signatures.select(*_ROW_KEYS, "sketch")
        )
        xor_bit_counts = zip_with(
            "sketch",
            "pivot_sketch",
            lambda left, right: bit_count(left.bitwiseXOR(right)),
        )
        is_candidate = (
            aggregate(xor_bit_counts, lit(0), lambda acc, x: acc + x)
            <= self.method.max_sketch_distance
        )
        pairs = materialize(pairs.filter(is_candidate).drop("sketch", "pivot_sketch"))
        endpoints = pairs.select(*_ROW_KEYS).union(
            pairs.select("pivot", "pivot_doc_id", "pivot_text_hash")
        )
        texts = materialize(self._texts_of(endpoints))
        is_similar = make_block_udf(self.method.are_alike, "boolean")(
            "text", "pivot_text"
        )
        return _join_node_and_pivot(pairs, texts).select(
            when(is_similar, col("doc_id")), col("pivot_doc_id")
        )

    def screen_tiles(self, members: DataFrame, block_size: int) -> DataFrame:
        """Split multi-component buckets into tiles and keep the members of pairs that pass the sketch filter."""
        component_sizes = members.groupBy("bucket", "component_id").agg(
            _count_as("size")
        )
        buckets = component_sizes.groupBy("bucket").agg(
            F.sum("size").alias("size"),
            F.max(struct("size", "component_id")).alias("largest"),
        )
        unresolved = lookup_join(
            members, buckets.filter("largest.size < size"), ["bucket"]
        ).dropna(subset="size")
        unresolved = lookup_join(
            unresolved, self.signatures.drop("doc_id", "digest"), ["node"]
        )

        # Isolate the largest component in dedicated blocks, numbered last and paired only with the shared blocks.
        isolated_size = when(col("size") > block_size, col("largest.size")).otherwise(0)
        num_shared_blocks = ceil((col("size") - isolated_size) / block_size)
        num_isolated_blocks = ceil(isolated_size / block_size)
        is_isolated = (isolated_size > 0) & (
            col("component_id") == col("largest.component_id")
        )
        block = when(
            is_isolated, num_shared_blocks + pmod(F.hash("node"), num_isolated_blocks)
        )
        block = block.otherwise(pmod(F.hash("node"), num_shared_blocks))
        last_paired_block = (
            num_shared_blocks + when(is_isolated, 0).otherwise(num_isolated_blocks) - 1
        )
        replicated = unresolved.withColumns(
            {
                "block": block.cast("int"),
                "met": explode(sequence(lit(0), last_paired_block.cast("int"))),
            }
        )
        member = struct(
            *_ROW_KEYS, "component_id", "block", "n_shingles", "sketch", "bands"
        )
        tiles = replicated.groupBy(
            "bucket",
            least("block", "met").alias("first_block"),
            greatest("block", "met").alias("second_block"),
        ).agg(collect_list(member).alias("members"))
        return materialize(tiles.mapInArrow(self.method.screen, SCREENED_SCHEMA))

    def tile_links(self, candidates: DataFrame) -> DataFrame:
        """Verify the screened candidates and return edges between the components they connect."""
        method = self.method
        tiles = lookup_join(candidates, self._texts_of(candidates), ["node"]).groupBy(
            *TILE_KEYS
        )
        return tiles.applyInArrow(
            lambda tile: method.confirm(tile), "doc_id long, component_id long"
        )

    def _texts_of(self, nodes: DataFrame) -> DataFrame:
        lookup_keys = broadcast_if_small(
            nodes.select(*_ROW_KEYS).distinct(), nodes.count()
        )
        texts = self.texts.join(lookup_keys, ["doc_id", "text_hash"])
        return texts.select("node", "text").dropDuplicates(["node"])


def _count_as(name: str) -> Column:
    return count("*").alias(name)


def _count_and_maybe_broadcast(materialized_df: DataFrame) -> DataFrame:
    return broadcast_if_small(materialized_df, materialized_df.count())


def _join_node_and_pivot(pairs: DataFrame, node_attributes: DataFrame) -> DataFrame:
    """Join ``node_attributes`` on each pair's node, then on its pivot with the columns prefixed by ``pivot_``."""
    pivot_attributes = node_attributes.toDF(
        *(
            "pivot" if name == "node" else f"pivot_{name}"
            for name in node_attributes.columns
        )
    )
    return lookup_join(
        lookup_join(pairs, node_attributes, ["node"]), pivot_attributes, ["pivot"]
    )


def _with_component_id(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = lookup_join(df, _count_and_maybe_broadcast(components), ["doc_id"])
    return joined.withColumn("component_id", coalesce("component_id", "doc_id"))
