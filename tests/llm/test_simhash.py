import random
from collections import Counter

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from loanloom.llm.hamming import find_hamming_edges
from loanloom.llm.jobs import simhash_groups
from loanloom.llm.simhash import drop_near_duplicates
from loanloom.session import create_local_dataframe
from tests.llm.corpora import (
    row_multiset,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support.shuffles import count_shuffled_rows


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hashes = np.array(
        [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * ((hashes >> bit) & 1).sum() > len(hashes)
    )


def connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    return components


def components_within_distance(fingerprints, distance):
    pairs = (
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= distance
    )
    return connected_components(fingerprints, pairs)


def test_job_matches_brute_force_reference(any_corpus):
    spark, folder, rows = any_corpus
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    components = components_within_distance(
        {fingerprint for _, fingerprint in fingerprints}, 4
    )
    group_ids = {}
    for doc_id, fingerprint in sorted(
        row for row in fingerprints if row[0] is not None
    ):
        group_ids.setdefault(components[fingerprint], doc_id)
    expected = Counter(
        (doc_id, f"{value:016x}", group_ids.get(components[value]))
        for doc_id, value in fingerprints
    )
    assert row_multiset(simhash_groups(spark, folder)) == expected


@pytest.mark.parametrize(
    ("distance", "variants_per_bucket"), [(0, 2**21), (1, 50), (3, 2**21), (4, 40_000)]
)
def test_hamming_edges_yield_same_components_as_brute_force(
    spark, distance, variants_per_bucket
):
    rng = random.Random(distance)
    values = [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(10))]
    for i in range(300):
        # A third cluster around one fingerprint; the rest form chains with steps at or one bit over the distance threshold.
        origin, n_flips = (
            (values[3], 2)
            if i % 3 == 0
            else (rng.choice(values), distance + rng.randint(0, 1))
        )
        values.append(origin ^ sum(1 << bit for bit in rng.sample(range(64), n_flips)))
    signed_values = set(np.array(values, np.uint64).view(np.int64).tolist())
    fingerprints_df = create_local_dataframe(
        spark, [(value,) for value in signed_values], "fingerprint long"
    )
    edges = find_hamming_edges(fingerprints_df, distance, variants_per_bucket).collect()
    assert connected_components(signed_values, edges) == components_within_distance(
        signed_values, distance
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(either_spark):
    long_text = generate_text(1, 3000)
    rows = [
        (5, long_text),
        (3, long_text + " extra"),
        (None, long_text.upper()),
        (None, generate_text(2, 80)),
        (None, generate_text(2, 80)),
    ]
    rows += [(7, generate_text(3, 80))] * 40 + [
        (7, generate_text(4, 80)),
        (9, ""),
        (8, None),
    ]
    docs = with_conflicting_columns(documents(either_spark, rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [
        (3, long_text + " extra"),
        (None, generate_text(2, 80)),
        (7, generate_text(3, 80)),
        (7, generate_text(4, 80)),
        (8, None),
    ]
    assert row_multiset(deduplicated_df, "doc_id", "text", "key") == Counter(
        (*row, "key") for row in expected
    )


def test_unique_documents_are_not_shuffled(spark_without_broadcasts):
    docs = documents(
        spark_without_broadcasts, [(i, generate_text(i % 500, 40)) for i in range(520)]
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert row_multiset(deduplicated_df, "doc_id") == Counter((i,) for i in range(500))
    assert count_shuffled_rows(deduplicated_df) < 100
