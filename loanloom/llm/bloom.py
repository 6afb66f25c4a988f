"""Bloom filter cascades (Larisch et al., "CRLite") for exact membership tests over a known universe of keys.

The first level contains the listed keys. The second contains the first level's false positives from the universe,
the third contains the listed keys that are false positives of the second, and so on until a level has no false
positives. A key is listed if it passes an odd number of consecutive levels, starting from the first.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from math import ceil, log, log2

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from loanloom.functions.sql import exprs
from loanloom.llm.arrays import (
    lengths_to_offsets,
    count_per_segment,
    list_offsets,
    to_list_array,
)
from loanloom.scratch import measured

# Gives a false positive rate of 1/64 per level, which keeps the number of levels, and thus Spark jobs, low.
MIN_HASHES = 6

# A single Bloom filter: (seed, number of hash functions, bit array as 64-bit words).
BloomLevel = tuple[int, int, np.ndarray]


def build_cascade(listed_keys: DataFrame, universe: DataFrame) -> list[BloomLevel]:
    """Build a cascade that separates the listed keys from the rest of the universe. Both need a string ``key`` column.

    The universe may contain duplicates and is only scanned, never shuffled. The first level is sized to produce
    about as many false positives as there are listed keys, so the cascade's size scales with the list: under
    eight bytes per listed key for a universe a billion times as large.
    """
    level_keys, key_count = measured(listed_keys.distinct(), "count(*)")
    if not key_count:
        return []
    levels = [
        _build_level(
            level_keys,
            key_count,
            0,
            max(MIN_HASHES, ceil(log2(1 + universe.count() / key_count))),
        )
    ]
    with _filter_by_level(universe, levels[0]) as matches:
        false_positives, key_count = measured(
            matches.distinct().subtract(level_keys), "count(*)"
        )
    while key_count:
        levels.append(_build_level(false_positives, key_count, len(levels), MIN_HASHES))
        with _filter_by_level(level_keys, levels[-1]) as matches:
            level_keys, (false_positives, key_count) = false_positives, measured(
                matches, "count(*)"
            )
    return levels


def filter_listed_keys(keys: Column, cascade: Broadcast) -> Column:
    """Filter an array column to the listed keys. All keys must belong to the cascade's universe."""

    def filter_batch(key_lists: pa.Array) -> pa.Array:
        flat_keys = key_lists.flatten()
        is_listed = _count_levels_passed(flat_keys, cascade.value) % 2 == 1
        return to_list_array(
            flat_keys.filter(is_listed),
            lengths_to_offsets(count_per_segment(is_listed, list_offsets(key_lists))),
        )

    return F.arrow_udf(filter_batch, "array<string>")(keys)


def _build_level(
    keys: DataFrame, key_count: int, seed: int, num_hashes: int
) -> BloomLevel:
    """Build a Bloom filter with a 50% fill ratio. Bits are aggregated in Spark; only the final words are collected."""
    words = np.zeros(ceil(key_count * num_hashes / log(2) / 64), np.int64)
    num_bits = 64 * len(words)

    def hash_batch(batch: pa.Array) -> pa.Array:
        return to_list_array(
            _bit_positions(batch, seed, num_hashes, num_bits).ravel(),
            num_hashes * np.arange(len(batch) + 1),
        )

    bits_df = keys.select(
        F.explode(F.arrow_udf(hash_batch, "array<long>")("key")).alias("bit")
    )
    words_df = bits_df.groupBy(F.expr("bit div 64 AS word")).agg(
        *exprs("bit_or(shiftleft(1L, int(bit % 64))) AS bits")
    )
    words_table = words_df.toArrow()
    words[words_table["word"].to_numpy()] = words_table["bits"].to_numpy()
    return seed, num_hashes, words


@contextmanager
def _filter_by_level(keys: DataFrame, level: BloomLevel) -> Iterator[DataFrame]:
    """Broadcast the level and yield the keys that pass it. The broadcast is unpersisted on exit."""
    level_broadcast = keys.sparkSession.sparkContext.broadcast([level])

    def might_contain(batch: pa.Array) -> pa.Array:
        return pa.array(_count_levels_passed(batch, level_broadcast.value) == 1)

    try:
        yield keys.filter(F.arrow_udf(might_contain, "boolean")("key"))
    finally:
        level_broadcast.unpersist()


def _count_levels_passed(keys: pa.Array, levels: Sequence[BloomLevel]) -> np.ndarray:
    encoded = keys.dictionary_encode()
    pass_counts = np.zeros(len(encoded.dictionary), int)
    active_indices = np.arange(len(encoded.dictionary))
    for seed, num_hashes, words in levels:
        positions = _bit_positions(
            encoded.dictionary.take(active_indices), seed, num_hashes, 64 * len(words)
        )
        active_indices = active_indices[
            ((words[positions // 64] >> (positions % 64)) & 1).all(axis=1)
        ]
        pass_counts[active_indices] += 1
    return pass_counts[encoded.indices.to_numpy()]


def _bit_positions(
    keys: pa.Array, seed: int, num_hashes: int, num_bits: int
) -> np.ndarray:
    """Double-hash each key to a row of bit positions. Each level rehashes the raw key, so collisions don't persist."""
    digests = b"".join(
        xxh3_128_digest(key, seed) for key in keys.cast(pa.large_binary()).to_pylist()
    )
    start, stride = np.frombuffer(digests, "<u8").reshape(-1, 2, 1).swapaxes(0, 1)
    hashes = (start + stride * np.arange(num_hashes, dtype=np.uint64)) >> 16
    return hashes.astype(np.int64) % num_bits
