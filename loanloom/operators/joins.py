"""Salted equi-joins for skewed keys, and a Bloom filter that prunes a join's large side before the shuffle.

Adaptive query execution (AQE) handles a skewed join only when both sides come straight from a shuffle, which is
not the case when one side is aggregated on the join key, as lookups usually are. ``spread_join`` uses salting
instead, applied only to hot keys.
"""

import re
from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.functions.sql import exprs, column_list, quoted
from loanloom.operators.sizing import fits_broadcast, get_shuffle_partitions
from loanloom.session import ROWS_PER_SLICE, create_local_dataframe

# Caps the broadcast list of hot keys (12 bytes each). Any further keys are joined unsalted, without losing rows.
MAX_HOT_KEYS = 10_000
# Hot keys only affect the plan, so a sample is enough. This many rows are sampled per full salt bucket (slice).
SAMPLES_PER_SLICE = 100
GRID_SLICE_DIVISOR = 100
# Caps each task's hash table, which can't spill. Above this many rows per task, a sort-merge join is used.
MAX_HASH_JOIN_ROWS = 2**19
# Caps the broadcast Bloom filter (16 bytes per word). At 8 keys per word, the false positive rate is 3%.
BLOOM_FILTER_WORDS = 2**21
MAY_MATCH = "_may_match"


def _key_hash(left: DataFrame, right: DataFrame, key: Sequence[str]) -> str:
    """Build an expression that hashes the join key identically on both sides, even if their types differ in width."""
    common_dtypes = left.select(*key).union(right.select(*key)).dtypes
    return f"xxhash64({', '.join(f'cast({quoted(name)} AS {dtype})' for name, dtype in common_dtypes)})"


def _hot_keys(rows: DataFrame, key_hash: str, rows_per_bucket: int) -> DataFrame | None:
    """Return hot key hashes and their salt bucket counts, or None. Collected once so that the result stays fixed."""
    spark = rows.sparkSession
    fraction = min(1.0, SAMPLES_PER_SLICE / rows_per_bucket)
    counts = (
        rows.selectExpr(f"{key_hash} AS hash")
        .sample(fraction, seed=0)
        .groupBy("hash")
        .count()
    )
    num_buckets = f"int(least(ceil(count / {fraction * rows_per_bucket}D), {4 * get_shuffle_partitions(spark)}))"
    top_keys = (
        counts.filter(f"{num_buckets} > 1")
        .orderBy(F.desc("count"))
        .limit(MAX_HOT_KEYS)
        .selectExpr("hash", num_buckets)
    )
    collected = top_keys.collect()
    return (
        create_local_dataframe(spark, collected, "_key_hash long, _slices int")
        if collected
        else None
    )


def _salt_hot_keys(
    skewed_df: DataFrame,
    replicated_df: DataFrame,
    key_hash: str,
    hot_keys: DataFrame,
    name: str,
) -> tuple[DataFrame, DataFrame]:
    """Salt the hot keys of ``skewed_df`` and copy the matching rows of ``replicated_df`` to every salt bucket.

    The salt hashes a row's values and its input partition ID, which also distributes duplicate rows. It must be
    deterministic across task retries, so floats are excluded: their sums depend on row order.
    """
    salt_cols = [
        quoted(name)
        for name, dtype in skewed_df.dtypes
        if not re.search(r"\b(map|variant|float|double)\b", dtype)
    ]
    salt = f"xxhash64({', '.join([*salt_cols, 'spark_partition_id()'])})"

    def with_salt(rows: DataFrame, bucket_expr: str) -> DataFrame:
        joined = rows.selectExpr("*", f"{key_hash} AS _key_hash").join(
            F.broadcast(hot_keys), "_key_hash", "left"
        )
        return joined.selectExpr(
            "* EXCEPT (_key_hash, _slices)", f"{bucket_expr} AS {name}"
        )

    return (
        with_salt(skewed_df, f"if(_slices IS NULL, 0, int(pmod({salt}, _slices)))"),
        with_salt(replicated_df, "explode(sequence(0, coalesce(_slices, 1) - 1))"),
    )


def spread_join(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    *,
    null_safe: bool = False,
    count_on: DataFrame | None = None,
    may_broadcast: bool = True,
    right_rows: int | None = None,
) -> DataFrame:
    """Join like ``left.join(right, key, how)``, handling skewed keys (including null) on the left side.

    If either side can be broadcast, this is a plain join. Otherwise the left keys are eagerly sampled and counted,
    and the hot ones are salted.

    Args:
        how: 'inner', 'left', 'left_semi' or 'left_anti'.
        null_safe: let null keys match each other.
        count_on: a cheaper DataFrame with the left side's keys, to avoid recomputing upstream joins to count them.
        may_broadcast: if false, shuffle both sides regardless of size estimates based on compressed files.
        right_rows: an upper bound on the row count of a shuffled right side. If each partition is small enough,
            a shuffle hash join is used instead of a sort-merge join.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"a {how} join would repeat the unmatched rows of a side that is copied to every slice"
        )
    sample_source = left if count_on is None else count_on
    join_cols = ["_key"] if null_safe else list(key)
    if not (may_broadcast and (fits_broadcast(right) or fits_broadcast(sample_source))):
        key_hash = _key_hash(left, right, key)
        hot_keys = _hot_keys(
            sample_source, key_hash, ROWS_PER_SLICE.value_in(left.sparkSession)
        )
        if hot_keys is not None:
            left, right = _salt_hot_keys(left, right, key_hash, hot_keys, "_slice")
            join_cols.append("_slice")
    if null_safe:
        key_struct = f"struct({column_list(key)}) AS _key"
        left = left.selectExpr("*", key_struct)
        right = right.selectExpr("*", key_struct).drop(*key)
    if not may_broadcast:
        fits_hash_join = (
            right_rows is not None
            and right_rows
            <= MAX_HASH_JOIN_ROWS * get_shuffle_partitions(left.sparkSession)
        )
        right = right.hint("shuffle_hash" if fits_hash_join else "merge")
    joined = left.join(right, join_cols, how)
    temp_cols = [column for column in join_cols if column not in key]
    return joined.drop(*temp_cols) if temp_cols else joined


def many_to_many_join(
    left: DataFrame, right: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Inner join with skew on either or both sides, distributing each hot key over a grid of salt buckets.

    Each grid cell outputs the cross product of two buckets, so buckets are much smaller than in ``spread_join``.
    """
    spark = left.sparkSession
    key_hash = _key_hash(left, right, key)
    salt_cols = []
    rows_per_bucket = ceil(ROWS_PER_SLICE.value_in(spark) / GRID_SLICE_DIVISOR)
    left_hot_keys, right_hot_keys = (
        _hot_keys(side, key_hash, rows_per_bucket) for side in (left, right)
    )
    if left_hot_keys is not None:
        left, right = _salt_hot_keys(
            left, right, key_hash, left_hot_keys, "_left_slice"
        )
        salt_cols.append("_left_slice")
    if right_hot_keys is not None:
        right, left = _salt_hot_keys(
            right, left, key_hash, right_hot_keys, "_right_slice"
        )
        salt_cols.append("_right_slice")
    if salt_cols:
        # An explicit partition count stops AQE from coalescing partitions that are small only before the join.
        left, right = (
            side.repartition(get_shuffle_partitions(spark), *key, *salt_cols)
            for side in (left, right)
        )
    return left.join(right, [*key, *salt_cols]).drop(*salt_cols)


def with_bloom_match(rows: DataFrame, keys: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add a ``MAY_MATCH`` flag without shuffling ``rows``. It is true for every key in ``keys``, including null.

    The keys are aggregated into a Bloom filter of bounded size, each setting four bits in one word. Too many keys
    only raise the false positive rate.
    """
    key_hash = _key_hash(rows, keys, key)
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (40, 46, 52, 58)
    )
    bloom_exprs = (
        f"{key_hash} & {BLOOM_FILTER_WORDS - 1} AS _word",
        f"{bitmask} AS _bits",
    )
    bloom_filter = (
        keys.selectExpr(*bloom_exprs)
        .groupBy("_word")
        .agg(*exprs("bit_or(_bits) AS _set"))
    )
    probed = rows.selectExpr("*", *bloom_exprs).join(
        F.broadcast(bloom_filter), "_word", "left"
    )
    return probed.selectExpr(
        "* EXCEPT (_word, _bits, _set)", f"(_set & _bits) <=> _bits AS {MAY_MATCH}"
    )
