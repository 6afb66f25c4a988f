"""Link 64-bit fingerprints within a small Hamming distance using meet-in-the-middle ball hashing.

Two fingerprints are within a given distance if and only if some *variant* is within half that distance of both. Each
fingerprint therefore emits its full Hamming ball (2,081 variants for distance 4), and equal variants are grouped.

The shuffle key is a variant's bit prefix, its *bucket*. All variants of one fingerprint in one bucket are shuffled as
a single row and expanded by the receiving task, which reduces the shuffle size by a factor of about 50.
Oversized buckets are split on additional bits; a single variant has at most one Hamming ball of fingerprints.
"""

from itertools import combinations
from math import ceil, comb, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from loanloom.functions.sql import exprs
from loanloom.llm.arrays import concat_ranges
from loanloom.operators.joins import spread_join
from loanloom.operators.rows import union_all
from loanloom.operators.sizing import get_shuffle_partitions
from loanloom.scratch import materialize, measured

FINGERPRINT_BITS = 64
# A task sorts at most this many variants at once, using about 80 MB.
VARIANTS_PER_BUCKET = 2**21
BITS_PER_SPLIT = 8


def find_hamming_edges(
    fingerprints: DataFrame,
    max_distance: int,
    variants_per_bucket: int = VARIANTS_PER_BUCKET,
) -> DataFrame:
    """Return edges (``one``, ``other``) with the same connected components as all pairs within ``max_distance``.

    ``fingerprints`` must hold distinct values in the long column ``fingerprint``. Each bucket returns a spanning
    forest of its pairs, so the edge count of a dense cluster is linear in its size rather than quadratic.
    """
    if not 0 <= max_distance <= 8:
        raise ValueError(
            f"ball hashing suits distances from 0 to 8 bits, got {max_distance}"
        )
    radius = ceil(max_distance / 2)
    half_full_buckets = (
        2
        * fingerprints.count()
        * _hamming_ball_size(FINGERPRINT_BITS, radius)
        / variants_per_bucket
    )
    depth = max(BITS_PER_SPLIT, ceil(log2(1 + half_full_buckets)))
    root_bucket = fingerprints.selectExpr(
        "fingerprint", "0L AS bucket", f"{radius} AS flips_left"
    )
    finalized = []
    pending = _split_buckets(root_bucket, 0, depth, radius)
    while depth < FINGERPRINT_BITS:
        oversized, num_oversized = measured(
            _find_oversized_buckets(pending, depth, radius, variants_per_bucket),
            "count(*)",
        )
        if not num_oversized:
            break
        finalized.append(spread_join(pending, oversized, ["bucket"], "left_anti"))
        next_depth = min(FINGERPRINT_BITS, depth + BITS_PER_SPLIT)
        pending = _split_buckets(
            materialize(spread_join(pending, oversized, ["bucket"], "left_semi")),
            depth,
            next_depth,
            radius,
        )
        depth = next_depth
    # An explicit partition count stops AQE from coalescing buckets that are only small until they are expanded.
    buckets = union_all([*finalized, pending]).repartition(
        get_shuffle_partitions(fingerprints.sparkSession), "bucket"
    )
    return buckets.groupBy("bucket", "depth").applyInArrow(
        lambda bucket: _find_bucket_edges(bucket, max_distance), "one long, other long"
    )


def _hamming_ball_size(num_bits: int, radius: int) -> int:
    return sum(comb(num_bits, flips) for flips in range(radius + 1))


def _hamming_ball_masks(num_bits: int, radius: int) -> list[int]:
    """Return the XOR masks that flip at most ``radius`` of the lowest ``num_bits`` bits, fewest flips first."""
    bit_masks = [1 << bit for bit in range(num_bits)]
    return [
        sum(subset)
        for flips in range(radius + 1)
        for subset in combinations(bit_masks, flips)
    ]


def _split_buckets(
    df: DataFrame, depth: int, next_depth: int, radius: int
) -> DataFrame:
    """Extend the bucket prefix from ``depth`` to ``next_depth`` bits, exploding each row into its variants' buckets."""
    extra_bits = next_depth - depth
    masks = ", ".join(f"{mask}L" for mask in _hamming_ball_masks(extra_bits, radius))
    next_bits = f"(shiftrightunsigned(fingerprint, {FINGERPRINT_BITS - next_depth}) & {2**extra_bits - 1}L)"
    return (
        df.selectExpr("*", f"explode(array({masks})) AS mask")
        .filter("bit_count(mask) <= flips_left")
        .selectExpr(
            "fingerprint",
            f"shiftleft(bucket, {extra_bits}) | ({next_bits} ^ mask) AS bucket",
            "flips_left - bit_count(mask) AS flips_left",
            f"{next_depth} AS depth",
        )
    )


def _find_oversized_buckets(
    df: DataFrame, depth: int, radius: int, max_variants: int
) -> DataFrame:
    ball_sizes = ", ".join(
        f"{_hamming_ball_size(FINGERPRINT_BITS - depth, flips)}L"
        for flips in range(radius + 1)
    )
    bucket_sizes = df.groupBy("bucket").agg(
        *exprs(f"sum(array({ball_sizes})[flips_left]) AS variants")
    )
    return bucket_sizes.filter(f"variants > {max_variants}").select("bucket")


def _find_bucket_edges(bucket: pa.Table, max_distance: int) -> pa.Table:
    fingerprints = bucket["fingerprint"].to_numpy().view(np.uint64)
    flips_left = bucket["flips_left"].to_numpy()
    src, dst = _find_colliding_pairs(
        fingerprints, flips_left, FINGERPRINT_BITS - bucket["depth"][0].as_py()
    )
    within_distance = (
        np.bitwise_count(fingerprints[src] ^ fingerprints[dst]) <= max_distance
    )
    roots = _component_roots(
        len(fingerprints), src[within_distance], dst[within_distance]
    )
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    signed = fingerprints.view(np.int64)
    return pa.table({"one": signed[non_roots], "other": signed[roots[non_roots]]})


def _find_colliding_pairs(
    fingerprints: np.ndarray, flips_left: np.ndarray, num_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct index pairs linking each row that shares a variant to the row nearest to that variant.

    For an odd distance the balls overshoot by one bit. However, if any two rows are within the distance via a variant,
    its nearest row is within the distance of all rows sharing it, so pairing only with that row preserves connectivity.
    """
    radius = int(flips_left.max())
    masks = np.array(_hamming_ball_masks(num_bits, radius), np.uint64)
    ball_sizes = np.array(
        [_hamming_ball_size(num_bits, flips) for flips in range(radius + 1)]
    )[flips_left]
    variants = masks[concat_ranges(0, ball_sizes)]
    variants ^= np.repeat(fingerprints & np.uint64(2**num_bits - 1), ball_sizes)
    order = np.argsort(variants)
    variants = variants[order]
    duplicates = np.flatnonzero(variants[1:] == variants[:-1])
    colliding = np.union1d(duplicates, duplicates + 1)
    variants = variants[colliding]
    rows = np.searchsorted(np.cumsum(ball_sizes), order[colliding], "right")
    unused_flips = flips_left[rows] - np.bitwise_count(
        variants ^ (fingerprints[rows] & np.uint64(2**num_bits - 1))
    )
    rows = rows[np.lexsort([-unused_flips, variants])]
    nearest = rows[np.searchsorted(variants, variants)]
    return np.divmod(np.unique(rows * len(fingerprints) + nearest), len(fingerprints))


def _component_roots(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's connected component, using union-find with path compression."""
    roots = np.arange(num_nodes)
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
