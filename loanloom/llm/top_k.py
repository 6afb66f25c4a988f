"""Exact top-k inner product search with norm and partial-sum pruning (Li et al., "FEXIPRO").

Candidates are scanned in descending norm order. A query terminates early once the product of the norms falls below
its k-th best score, the pruning threshold (the ``floor`` column). All vectors are rotated onto the candidates'
singular vectors, so that the leading coordinates account for most of an inner product. Their partial sum plus the
product of the residual norms is an upper bound on the score (Cauchy-Schwarz), and only pairs whose bound reaches the
threshold are scored exactly.

Both sides are partitioned into blocks, and neither is broadcast. The candidate block with the largest norms is
searched first, giving each query an initial threshold that is used to prune the remaining blocks.
"""

from collections.abc import Iterator
from functools import partial
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from loanloom.functions.sql import exprs, quoted
from loanloom.llm.arrays import list_offsets
from loanloom.operators.sizing import get_shuffle_partitions
from loanloom.scratch import materialize, measured

# Approximate number of vector components per block (16 MB), regardless of the dimension.
COMPONENTS_PER_BLOCK = 2**21
# Limits the collected Gram matrix and the broadcast rotation matrix to 128 MB.
MAX_DIMENSIONS = 4096
# Maximum number of norm tiers collected to the driver. Above it, adjacent blocks share a tier and its maximum norm.
MOST_RUNGS = 1024
TILE_SIZE = 1024
# The partial sums cover the leading singular vectors that account for this fraction of the candidates' energy.
HEAD_ENERGY = 0.85
# Upper bounds are padded by this fraction of the product of the norms, well above the rotation's rounding error.
BOUND_TOLERANCE = 1e-9

_LOWEST, _HIGHEST = -(2**63), 2**63 - 1
_NORM = "sqrt(aggregate(vector, 0D, (total, x) -> total + double(x) * x))"


def quantize_vectors(
    rows: DataFrame,
    scale: int,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return ``vec_id`` and the integer ``vector`` floor(scale * x), clamped to the range of a long.

    Rows are dropped if their id or vector is null, or a component is null or not finite. Other columns are ignored.
    """
    quoted_id = quoted(id_column)
    quoted_vector = quoted(vector_column)
    is_valid = f"{quoted_id} IS NOT NULL AND forall({quoted_vector}, x -> x IS NOT NULL AND abs(double(x)) < double('infinity'))"
    return rows.filter(is_valid).selectExpr(
        f"bigint({quoted_id}) AS vec_id",
        f"transform({quoted_vector}, x -> floor({scale} * double(x))) AS vector",
    )


def top_k_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    components_per_block: int = COMPONENTS_PER_BLOCK,
) -> DataFrame:
    """Return up to ``k`` top-scoring candidates per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs must have the format returned by ``quantize_vectors``. Candidates with the query's own id are skipped,
    and ties go to the smaller id. Duplicate candidates are ranked separately; queries are deduplicated by id, keeping
    the greatest vector. Vectors with fewer components are zero-padded, and scores are clamped to the range of a long.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = candidates.sparkSession
    unique_queries = (
        queries.groupBy("vec_id")
        .agg(*exprs("max(vector) AS vector"))
        .selectExpr("*", f"{_NORM} AS norm")
    )
    queries, query_count = measured(unique_queries, "count(*)")
    candidate_count, dimension = candidates.selectExpr(
        "count(*)", "greatest(max(size(vector)), 1)"
    ).first()
    if dimension > MAX_DIMENSIONS:
        raise ValueError(
            f"vectors of up to {MAX_DIMENSIONS} components can be searched, got one of {dimension}"
        )
    rows_per_block = max(1, components_per_block // dimension)
    block_count = max(ceil(candidate_count / rows_per_block), 2)
    query_block_count = max(ceil(query_count / rows_per_block), 1)
    blocks = _partition_by_norm(candidates, block_count)
    norm_tiers = _build_norm_tiers(blocks, block_count)
    first_block = norm_tiers[0].first if norm_tiers else 0
    rotation = spark.sparkContext.broadcast(
        _compute_singular_vectors(blocks, dimension)
    )

    def search_blocks(assignments: DataFrame, candidate_blocks: DataFrame) -> DataFrame:
        cell_keys = ["query_block", "block"]
        left = assignments.selectExpr(
            "*", f"int(pmod(xxhash64(vec_id), {query_block_count})) AS query_block"
        )
        right = candidate_blocks.selectExpr(
            "*", f"explode(sequence(0, {query_block_count - 1})) AS query_block"
        )
        # An explicit partition count stops AQE from coalescing cells, which are small but expensive to compute.
        left, right = (
            side.repartition(get_shuffle_partitions(spark), *cell_keys).groupBy(
                *cell_keys
            )
            for side in (left, right)
        )
        return left.cogroup(right).applyInArrow(
            lambda query_table, offered: _search_cell(
                query_table, offered, *rotation.value, k
            ),
            "query_id long, vec_id long, score long",
        )

    initial_assignments = queries.selectExpr(
        "*", f"{_LOWEST}L AS floor", f"{first_block} AS block"
    )
    initial_matches = materialize(
        search_blocks(initial_assignments, blocks.filter(f"block = {first_block}"))
    )
    thresholds = (
        initial_matches.groupBy("query_id")
        .agg(*exprs(f"if(count(*) = {k}, min(score), NULL)"))
        .toDF("vec_id", "floor")
    )
    assignments = _assign_queries_to_blocks(
        queries.join(thresholds, "vec_id", "left"), norm_tiers
    )
    remaining_matches = search_blocks(
        assignments.filter(f"block <> {first_block}"),
        blocks.filter(f"block <> {first_block}"),
    )
    rank_expr = "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)"
    return (
        initial_matches.union(remaining_matches)
        .selectExpr("query_id", f"{rank_expr} AS rank", "vec_id", "score")
        .filter(f"rank <= {k}")
    )


def _partition_by_norm(candidates: DataFrame, count: int) -> DataFrame:
    """Range-partition the candidates into evenly sized blocks by descending norm.

    The result is materialized because the partition boundaries are sampled.
    """
    partitioned = candidates.selectExpr(
        "vec_id", "vector", f"{_NORM} AS norm"
    ).repartitionByRange(count, F.desc("norm"), "vec_id")
    return materialize(partitioned.selectExpr("*", "spark_partition_id() AS block"))


def _build_norm_tiers(blocks: DataFrame, count: int) -> list[Row]:
    """Return up to ``MOST_RUNGS`` sorted block ranges, each with its ``first`` and ``last`` block and maximum norm."""
    tiers = blocks.groupBy(F.expr(f"block div {ceil(count / MOST_RUNGS)} AS rung"))
    return sorted(
        tiers.agg(*exprs("min(block) AS first", "max(block) AS last", "max(norm)"))
        .drop("rung")
        .collect()
    )


def _assign_queries_to_blocks(queries: DataFrame, norm_tiers: list[Row]) -> DataFrame:
    """Explode each query to one row per block, pruning tiers whose maximum norm can't reach its threshold."""
    tier_structs = ", ".join(
        f"struct({first}, {last}, {max_norm * (1 + BOUND_TOLERANCE)!r}D)"
        for first, last, max_norm in norm_tiers
    )
    tiers_expr = f"cast(array({tier_structs}) AS array<struct<first: int, last: int, length: double>>)"
    eligible_tiers = (
        f"filter({tiers_expr}, rung -> floor IS NULL OR rung.length * norm >= floor)"
    )
    eligible_blocks = (
        f"flatten(transform({eligible_tiers}, rung -> sequence(rung.first, rung.last)))"
    )
    return queries.selectExpr(
        "* EXCEPT (floor)",
        f"nvl(floor, {_LOWEST}L) AS floor",
        f"explode({eligible_blocks}) AS block",
    )


def _compute_singular_vectors(
    candidates: DataFrame, dimension: int
) -> tuple[np.ndarray, int]:
    """Return the right singular vectors as columns, by descending singular value, and how many the partial sums use.

    They are the eigenvectors of the Gram matrix, which is summed over all rows and has a fixed size.
    """
    partial_grams = candidates.select("vector").mapInArrow(
        partial(_compute_gram_entries, dimension), "cell long, value double"
    )
    entries = partial_grams.groupBy("cell").agg(*exprs("sum(value) AS value")).toArrow()
    gram = np.zeros(dimension**2)
    gram[entries["cell"].to_numpy()] = entries["value"].to_numpy()
    eigenvalues, eigenvectors = np.linalg.eigh(gram.reshape(dimension, dimension))
    return eigenvectors[:, ::-1], 1 + int(
        np.sum(np.cumsum(eigenvalues[::-1]) < HEAD_ENERGY * eigenvalues.sum())
    )


def _compute_gram_entries(
    dimension: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    gram = np.zeros((dimension, dimension))
    for batch in batches:
        vectors = _to_matrix(batch["vector"], dimension).astype(float)
        gram += vectors.T @ vectors
    nonzero_indices = np.flatnonzero(gram)
    yield pa.record_batch(
        {"cell": nonzero_indices, "value": gram.ravel()[nonzero_indices]}
    )


def _to_matrix(vectors: pa.ListArray, dimension: int) -> np.ndarray:
    """Stack vectors as rows, zero-padded or truncated to the candidates' dimension. Inner products are unaffected."""
    sizes = np.diff(list_offsets(vectors))
    matrix = np.zeros((len(sizes), sizes.max(initial=dimension)), np.int64)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :dimension]


class _Vectors(NamedTuple):
    """A batch of vectors, one per row.

    The inner product of two ``bounding`` rows is an upper bound on that of the corresponding ``exact`` rows.
    """

    ids: np.ndarray
    norms: np.ndarray
    exact: np.ndarray
    bounding: np.ndarray

    def part(self, start: int, stop: int) -> "_Vectors":
        return _Vectors(*(column[start:stop] for column in self))


def _prepare_vectors(rows: pa.Table, rotation: np.ndarray, head_dims: int) -> _Vectors:
    exact = _to_matrix(rows["vector"].combine_chunks(), len(rotation))
    norms = rows["norm"].to_numpy()
    rotated = exact @ rotation
    bounding = np.column_stack(
        [
            rotated[:, :head_dims],
            np.linalg.norm(rotated[:, head_dims:], axis=1),
            norms * BOUND_TOLERANCE**0.5,
        ]
    )
    return _Vectors(rows["vec_id"].to_numpy(), norms, exact, bounding)


def _search_cell(
    query_table: pa.Table,
    offered: pa.Table,
    rotation: np.ndarray,
    head_dims: int,
    k: int,
) -> pa.Table:
    results = [np.zeros((3, 0), np.int64)]
    if len(query_table) and len(offered):
        offered = offered.sort_by([("norm", "descending"), ("vec_id", "ascending")])
        queries = _prepare_vectors(query_table, rotation, head_dims)
        candidates = _prepare_vectors(offered, rotation, head_dims)
        thresholds = query_table["floor"].to_numpy()
        for offset in range(0, len(query_table), TILE_SIZE):
            results.append(
                _search_tile(
                    queries.part(offset, offset + TILE_SIZE),
                    thresholds[offset : offset + TILE_SIZE].copy(),
                    candidates,
                    k,
                )
            )
    return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])


def _search_tile(
    queries: _Vectors, thresholds: np.ndarray, candidates: _Vectors, k: int
) -> np.ndarray:
    """Return the top-k matches as three rows: query ids, candidate ids and scores.

    Candidate batches start small to raise the pruning thresholds early.
    """
    top_matches, start = np.zeros((3, 0), np.int64), 0
    while start < len(candidates.ids):
        batch = candidates.part(start, start + min(max(start, 4 * k), TILE_SIZE))
        start += len(batch.ids)
        min_scores = np.where(thresholds == _LOWEST, -np.inf, thresholds)
        active = np.flatnonzero(
            queries.norms * batch.norms[0] * (1 + BOUND_TOLERANCE) >= min_scores
        )
        if not len(active):
            break
        rows, columns = np.nonzero(
            queries.bounding[active] @ batch.bounding.T >= min_scores[active, None]
        )
        rows = active[rows]
        scores = _exact_scores(queries, rows, batch, columns)
        is_eligible = (scores >= thresholds[rows]) & (
            queries.ids[rows] != batch.ids[columns]
        )
        top_matches = np.hstack(
            [top_matches, np.array([rows, batch.ids[columns], scores])[:, is_eligible]]
        )
        top_matches = top_matches[
            :, np.lexsort([top_matches[1], ~top_matches[2], top_matches[0]])
        ]
        ranks = np.arange(1, top_matches.shape[1] + 1) - np.searchsorted(
            top_matches[0], top_matches[0]
        )
        thresholds[top_matches[0, ranks == k]] = top_matches[2, ranks == k]
        top_matches = top_matches[:, ranks <= k]
    return np.array([queries.ids[top_matches[0]], top_matches[1], top_matches[2]])


def _exact_scores(
    queries: _Vectors, rows: np.ndarray, strip: _Vectors, columns: np.ndarray
) -> np.ndarray:
    scores = np.zeros(len(rows), np.int64)
    for offset in range(0, len(rows), TILE_SIZE):
        pairs = slice(offset, offset + TILE_SIZE)
        scores[pairs] = np.einsum(
            "ij,ij->i", queries.exact[rows[pairs]], strip.exact[columns[pairs]]
        )
    for pair in np.flatnonzero(
        queries.norms[rows] * strip.norms[columns] > _HIGHEST / 2
    ):
        unclamped_score = queries.exact[rows[pair]].astype(object) @ strip.exact[
            columns[pair]
        ].astype(object)
        scores[pair] = min(max(unclamped_score, _LOWEST), _HIGHEST)
    return scores
