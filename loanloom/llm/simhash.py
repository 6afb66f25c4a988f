"""Near-duplicate detection with SimHash (Charikar; Manku et al., "Detecting Near-Duplicates for Web Crawling")."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from loanloom.functions.sql import exprs
from loanloom.llm.arrays import (
    IS_SPACE,
    lengths_to_offsets,
    to_buffers,
    concat_ranges,
    runs,
)
from loanloom.llm.documents import (
    DOCUMENT_KEY,
    TEXT_BYTES,
    pack_documents,
    text_udf,
    unpack_documents,
)
from loanloom.llm.hamming import FINGERPRINT_BITS, find_hamming_edges
from loanloom.operators.components import connected_components
from loanloom.operators.incremental import with_keys, without_keys
from loanloom.operators.joins import spread_join
from loanloom.operators.rows import greatest_per_key
from loanloom.operators.sizing import estimate_size_bytes, compact_small_output
from loanloom.scratch import materialize, measured

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42


def simhash(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of ``text``: a bit is set if it is set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace and A-Z is lowercased. A text shorter than a shingle is treated as one
    shingle, and a null or blank text has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    return text_udf(partial(_compute_fingerprints, shingle_words), "long")(
        F.expr(TEXT_BYTES)
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row, including duplicates.

    Documents are linked if their fingerprints are within Hamming distance ``max_distance``, and each connected
    component is labeled with its smallest id. Rows with a null id are linked like any other; a component of only such
    rows has a null label. Blank texts share a fingerprint, and therefore a component. Other columns are ignored.
    """
    fingerprints, groups = _fingerprint_groups(docs, shingle_words, max_distance)
    component_ids = groups.selectExpr("fingerprint", "leader.doc_id AS component_id")
    return spread_join(fingerprints, component_ids, ["fingerprint"]).select(
        "key.doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row with the smallest id from each of the ``near_duplicate_groups``, with all its columns.

    A row with a null id is kept only if all ids in its group are null. The texts are joined to the keys to drop
    rather than the keys to keep, so very little text is shuffled when the corpus has few duplicates.
    """
    fingerprints, groups = _fingerprint_groups(docs, shingle_words, max_distance)
    canonical_keys = groups.filter("first = leader").selectExpr(
        "leader AS key", "true AS leads"
    )
    duplicate_keys = (
        fingerprints.groupBy("key")
        .count()
        .join(canonical_keys, "key", "left")
        .filter("leads IS NULL OR count > 1")
    )
    duplicate_keys, has_canonical_duplicates = measured(
        compact_small_output(duplicate_keys, estimate_size_bytes(fingerprints)),
        "any(leads)",
    )
    keyed_docs = pack_documents(docs, F.expr(f"{DOCUMENT_KEY} AS key"))
    deduplicated = without_keys(keyed_docs, duplicate_keys, ["key"])
    if has_canonical_duplicates:
        deduplicated = deduplicated.unionByName(
            _deduplicate_by_key(
                with_keys(keyed_docs, duplicate_keys.filter("leads"), ["key"])
            )
        )
    return unpack_documents(deduplicated)


def _deduplicate_by_key(df: DataFrame) -> DataFrame:
    """Deduplicate rows with the same id and text deterministically, keeping the greatest by the other columns."""
    tiebreaker = F.col("doc").dropFields("text").cast("string")
    return greatest_per_key(
        df.withColumn("others", tiebreaker), ["key"], ["others"]
    ).drop("others")


def _fingerprint_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's fingerprint, and a table of the distinct fingerprints.

    In the latter, ``first`` is the fingerprint's smallest document key and ``leader`` is its component's canonical key.
    """
    fingerprints = materialize(
        docs.select(
            F.expr(f"{DOCUMENT_KEY} AS key"),
            simhash(shingle_words).alias("fingerprint"),
        )
    )

    def compact_and_materialize(df: DataFrame) -> DataFrame:
        return materialize(compact_small_output(df, estimate_size_bytes(fingerprints)))

    distinct = compact_and_materialize(
        fingerprints.groupBy("fingerprint").agg(
            *exprs(f"{_min_key_expr('key')} AS first")
        )
    )
    components = connected_components(
        find_hamming_edges(distinct.select("fingerprint"), max_distance)
    ).toDF("fingerprint", "root")
    labeled = compact_and_materialize(
        distinct.join(components, "fingerprint", "left").withColumn(
            "root", F.coalesce("root", "fingerprint")
        )
    )
    canonical_keys = labeled.groupBy("root").agg(
        *exprs(f"{_min_key_expr('first')} AS leader")
    )
    return fingerprints, compact_and_materialize(
        spread_join(labeled, canonical_keys, ["root"]).drop("root")
    )


def _min_key_expr(key: str) -> str:
    return f"min(struct({key}.doc_id IS NULL, {key} AS key)).key"


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    hashes, shingle_counts = _hash_shingles(texts, shingle_words)
    fingerprints = np.zeros(len(texts), np.uint64)
    non_blank = np.flatnonzero(shingle_counts)
    hash_starts = lengths_to_offsets(shingle_counts)[non_blank]
    for bit in range(FINGERPRINT_BITS):
        votes = np.add.reduceat((hashes >> bit) & 1, hash_starts)
        fingerprints[non_blank] |= (2 * votes > shingle_counts[non_blank]).astype(
            np.uint64
        ) << bit
    return pa.array(fingerprints.view(np.int64))


def _hash_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of all shingle hashes, and the number of shingles per text."""
    data, offsets = to_buffers(texts)
    starts, ends, word_offsets = runs(~IS_SPACE[data], offsets)
    # Normalize to exactly one space after each word, so every shingle is a slice of the same buffer.
    byte_offsets = lengths_to_offsets(ends - starts + 1)
    normalized = data.take(concat_ranges(starts, np.diff(byte_offsets)), mode="clip")
    normalized[byte_offsets[1:] - 1] = ord(" ")
    buffer = normalized.tobytes().lower()
    word_counts = np.diff(word_offsets)
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    first_words = concat_ranges(word_offsets[:-1], shingle_counts)
    stops = (
        byte_offsets[
            first_words
            + np.repeat(np.minimum(word_counts, shingle_words), shingle_counts)
        ]
        - 1
    )
    shingle_spans = zip(byte_offsets[first_words].data, stops.data)
    return (
        np.fromiter(
            (
                xxh64_intdigest(buffer[start:stop], HASH_SEED)
                for start, stop in shingle_spans
            ),
            np.uint64,
        ),
        shingle_counts,
    )
