"""Join helpers that tolerate skewed join keys."""

import zlib
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    expr,
    isnotnull,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

MAX_BROADCAST_ROWS = 500_000


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Left-join a lookup table that has one or very few rows per key. Null keys never match.

    Spark broadcasts the lookup table if it is small enough. Otherwise, adaptive query execution
    (AQE) splits skewed partitions across tasks, but only if both sides are shuffled for this join
    and nothing downstream relies on its output partitioning. A lookup table just aggregated by the
    same keys would prevent that. Adding a salted hash of the keys to the join condition matches
    the same rows and gives each lookup its own partitioning.
    """
    dtypes = dict(lookup_df.dtypes)
    right_keys = {key: f"_looked_up_{key}" for key in join_keys}
    left_key_exprs = [f"try_cast({key} AS {dtypes[key]})" for key in join_keys]
    salt = zlib.crc32(",".join(dtypes).encode())
    hash_condition = f"xxhash64({salt}, {', '.join(left_key_exprs)}) = xxhash64({salt}, {', '.join(right_keys.values())})"
    condition = " AND ".join(
        [
            hash_condition,
            *(f"{key} = {right_key}" for key, right_key in right_keys.items()),
        ]
    )
    return df.join(
        lookup_df.withColumnsRenamed(right_keys), expr(condition), "left"
    ).drop(*right_keys.values())


def flag_matches(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a non-null boolean column indicating whether the row's join keys exist in ``lookup_df``."""
    keys_df = lookup_df.select(*join_keys).distinct().withColumn(flag_col, lit(True))
    return lookup_join(df, keys_df, join_keys).withColumn(flag_col, isnotnull(flag_col))


def semi_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose join keys exist in ``lookup_df``, which may contain duplicate keys."""
    return df.join(
        lookup_df.select(*join_keys).distinct(), list(join_keys), "left_semi"
    ).select(*df.columns)


def split_by_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into possible matches and definite non-matches in ``lookup_df``.

    Key types must be the same on both sides. Each key sets three bits in a Bloom filter that is always small
    enough to broadcast. The false positive rate grows with the number of lookup keys. Matching is null-safe.
    """
    key_hash = xxhash64(*join_keys)
    word_index = pmod(shiftright(key_hash, 18), lit(MAX_BROADCAST_ROWS))
    bit_offsets = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    )
    bit1, bit2, bit3 = (
        call_function("shiftleft", lit(1).cast("bigint"), offset)
        for offset in bit_offsets
    )
    bitmask = bit1.bitwiseOR(bit2).bitwiseOR(bit3)
    bloom_filter_df = lookup_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bitmask).alias("_bits")
    )
    probed_df = df.join(broadcast(bloom_filter_df), word_index == col("_word"), "left")
    might_match = col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
    return probed_df.filter(might_match).select(*df.columns), probed_df.filter(
        ~might_match
    ).select(*df.columns)


def broadcast_if_small(df: DataFrame, num_rows: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if ``num_rows`` is at most ``MAX_BROADCAST_ROWS``."""
    return broadcast(df) if num_rows <= MAX_BROADCAST_ROWS else df
