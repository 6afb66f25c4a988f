from collections import Counter
from math import floor, inf, nan

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from loanloom.llm import top_k
from loanloom.llm.jobs import nearest_vectors
from loanloom.llm.top_k import quantize_vectors, top_k_inner_products
from loanloom.session import create_local_dataframe
from tests.llm.corpora import row_multiset, with_conflicting_columns


def reference_top_k(queries, candidates, k):
    results = Counter()
    for query_id, query in queries:
        products = (
            (sum(map(int.__mul__, query, vector)), vec_id)
            for vec_id, vector in candidates
        )
        ranked = sorted(
            (-min(max(score, -(2**63)), 2**63 - 1), vec_id)
            for score, vec_id in products
        )
        top_matches = [
            (vec_id, -neg_score) for neg_score, vec_id in ranked if vec_id != query_id
        ][:k]
        results.update(
            (query_id, rank, *entry) for rank, entry in enumerate(top_matches, 1)
        )
    return results


def scaled(rows):
    return [
        (vec_id, [min(max(floor(256 * x), -(2**63)), 2**63 - 1) for x in vector])
        for vec_id, vector in rows
    ]


def test_job_matches_brute_force_reference(spark, sample_corpus):
    table = pq.read_table(
        sample_corpus / "embeddings.parquet", columns=["vec_id", "embedding"]
    )
    rows = scaled(zip(*table.to_pydict().values()))
    expected = reference_top_k([row for row in rows if row[0] % 50 == 0], rows, 5)
    assert row_multiset(nearest_vectors(spark, str(sample_corpus))) == expected


@pytest.mark.parametrize(
    ("k", "block_rows", "rungs"), [(5, 100, 1024), (12, 10, 1024), (5, 25, 5)]
)
def test_handles_many_blocks_with_skewed_norms_and_duplicate_vectors(
    spark_at_scale, monkeypatch, k, block_rows, rungs
):
    monkeypatch.setattr(top_k, "MOST_RUNGS", rungs)
    rng = np.random.default_rng(k)
    vectors = (
        rng.normal(size=(600, 8)) * rng.lognormal(1, 1, (600, 1)) * 0.7 ** np.arange(8)
    ).astype(int)
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    vectors_df = create_local_dataframe(
        spark_at_scale, rows, "vec_id long, vector array<long>"
    )
    result_df = top_k_inner_products(
        vectors_df.filter("vec_id % 5 = 0"),
        vectors_df,
        k,
        components_per_block=8 * block_rows,
    )
    assert row_multiset(result_df) == reference_top_k(rows[::5], rows, k)


def test_handles_edge_case_vectors(spark):
    valid_rows = [
        (0, [1.0, -0.5]),
        (1, [0.0, 0.0]),
        (2, []),
        (3, [0.25]),
        (4, [-0.001, 2.0, 3.0]),
        (5, [2.0**100, 1.0]),
    ]
    valid_rows += [(6, [-(2.0**100), 0.0]), (7, [2.0**30, -(2.0**30)])]
    invalid_rows = [
        (None, [1.0, 1.0]),
        (8, None),
        (9, [1.0, None]),
        (10, [nan, 1.0]),
        (11, [1.0, -inf]),
    ]
    embeddings_df = create_local_dataframe(
        spark,
        [*valid_rows, valid_rows[0], *invalid_rows],
        "vec_id long, embedding array<float>",
    )
    vectors_df = quantize_vectors(with_conflicting_columns(embeddings_df), 256)
    expected = reference_top_k(
        scaled(valid_rows), scaled([*valid_rows, valid_rows[0]]), 20
    )
    assert row_multiset(top_k_inner_products(vectors_df, vectors_df, 20)) == expected


def test_empty_candidates_or_queries_return_no_rows(spark):
    vectors_df = create_local_dataframe(
        spark, [(1, [1, 2])], "vec_id long, vector array<long>"
    )
    assert top_k_inner_products(vectors_df, vectors_df.limit(0), 5).collect() == []
    assert top_k_inner_products(vectors_df.limit(0), vectors_df, 5).collect() == []


def test_bounds_prune_most_exact_inner_products(monkeypatch):
    vectors = (
        np.random.default_rng(0).normal(size=(3000, 32)) * 100 * 0.8 ** np.arange(32)
    ).astype(int)
    columns = {
        "vec_id": range(3000),
        "vector": vectors.tolist(),
        "norm": np.linalg.norm(vectors, axis=1),
    }
    table = pa.table(columns | {"floor": [-(2**63)] * 3000})
    pair_counts = []
    original_exact_scores = top_k._exact_scores
    monkeypatch.setattr(
        top_k,
        "_exact_scores",
        lambda *args: pair_counts.append(len(args[1])) or original_exact_scores(*args),
    )
    rotation = np.linalg.svd(vectors, full_matrices=False).Vh.T
    assert len(top_k._search_cell(table[:100], table, rotation, 8, 5)) == 500
    assert sum(pair_counts) < 0.05 * 100 * 3000
