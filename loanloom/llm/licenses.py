"""Fuzzy matching of license notices by diagonal voting (as in Pearson and Lipman's FASTA).

Each word trigram in a document is hashed and joined to its occurrences in the notices. A hit votes for its
*diagonal*: its position in the document minus its position in the notice. All votes for a verbatim notice fall on
one diagonal, while inserted or deleted words shift the remaining votes to a neighbouring one.
"""

from bisect import bisect_left
from collections.abc import Sequence
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.functions.sql import exprs, text
from loanloom.llm.documents import DOCUMENT_KEY, ascii_lower, expand_struct
from loanloom.llm.license_notices import LICENSE_NOTICES
from loanloom.operators.joins import spread_join
from loanloom.scratch import materialize, measured
from loanloom.session import create_local_dataframe

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
NGRAM_SIZE = 3
MIN_COVERAGE = 0.8
MAX_DRIFT = 5
# Shorter notices must match verbatim, because a single word can change their meaning.
MIN_WORDS_FOR_FUZZY_MATCH = 10

_SPAN_FIELDS = "first_word, last_word, notice, label, coverage, verbatim"
_CHAIN_TYPE = pa.struct(
    {"first_word": pa.int64(), "last_word": pa.int64(), "matched": pa.int64()}
)


def scan_licenses(
    docs: DataFrame,
    notices: Sequence[tuple[str, str]] = LICENSE_NOTICES,
    min_coverage: float = MIN_COVERAGE,
    most_drift: int = MAX_DRIFT,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the sorted ``spans`` matching a notice for every row, including duplicates.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased, and are indexed from 0.
    Each span has its ``first_word`` and ``last_word``, the index of its ``notice`` in ``notices``, its ``label``,
    its ``coverage`` and a ``verbatim`` flag. Spans may overlap. A null or empty text has no words and no spans,
    rows with a duplicate or null id keep their own spans, and other columns are ignored.

    Args:
        notices: (label, text) pairs. Each text must have at least three words.
        min_coverage: the minimum fraction of both the notice and the span that must match in order.
        most_drift: the maximum number of words that may be inserted or deleted at one position.
    """
    hits = materialize(
        _match_ngrams(docs, _build_notice_ngrams(docs.sparkSession, notices))
    )
    spans = _filter_by_coverage(
        _merge_diagonals(_group_by_diagonal(hits.filter("position >= 0")), most_drift),
        min_coverage,
    )
    spans_per_doc = spans.groupBy("key").agg(
        *exprs(f"array_sort(collect_list(struct({_SPAN_FIELDS}))) AS spans")
    )
    word_counts = hits.filter("position < 0").select("key", "n_words")
    scanned = spread_join(word_counts, materialize(spans_per_doc), ["key"], "left")
    return scanned.selectExpr(
        "key.doc_id", "bigint(n_words) AS n_words", "coalesce(spans, array()) AS spans"
    )


def _explode_ngrams(df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Emit a row per word n-gram with its ``position`` and ``hash``, plus a sentinel row per text at position -1."""
    words_expr = f"regexp_extract_all({ascii_lower("coalesce(text, '')")}, {text(WORD_PATTERN)}, 0)"
    count_expr = f"greatest(size(words) - {NGRAM_SIZE - 1}, 0)"
    slices = ", ".join(
        f"slice(words, {start + 1}, {count_expr})" for start in range(NGRAM_SIZE)
    )
    ngrams = df.selectExpr(*passthrough_cols, f"{words_expr} AS words").selectExpr(
        "* EXCEPT (words)",
        "size(words) AS n_words",
        f"concat(array(NULL), arrays_zip({slices})) AS grams",
    )
    return ngrams.selectExpr(
        "* EXCEPT (grams)", "posexplode_outer(grams) AS (place, gram)"
    ).selectExpr("* EXCEPT (place)", "place - 1 AS position", "xxhash64(gram) AS hash")


def _build_notice_ngrams(
    spark: SparkSession, notices: Sequence[tuple[str, str]]
) -> DataFrame:
    indexed_notices = [(index, *notice) for index, notice in enumerate(notices)]
    ngrams = _explode_ngrams(
        create_local_dataframe(
            spark, indexed_notices, "notice int, label string, text string"
        ),
        "notice",
        "label",
    )
    materialized, min_words = measured(ngrams.coalesce(1), "min(n_words)")
    if notices and min_words < NGRAM_SIZE:
        raise ValueError(f"a notice needs at least {NGRAM_SIZE} words")
    return materialized.filter("position >= 0").selectExpr(
        "hash",
        "notice",
        "label",
        "n_words AS notice_words",
        "position AS notice_position",
        "gram AS notice_gram",
    )


def _match_ngrams(docs: DataFrame, notice_ngrams: DataFrame) -> DataFrame:
    """Return the n-grams that match a notice, excluding hash collisions, plus each document's sentinel row."""
    joined = spread_join(
        _explode_ngrams(docs, f"{DOCUMENT_KEY} AS key"), notice_ngrams, ["hash"], "left"
    )
    return joined.filter("position < 0 OR gram = notice_gram").drop(
        "hash", "gram", "notice_gram"
    )


def _group_by_diagonal(hits: DataFrame) -> DataFrame:
    """Collect the distinct votes for each diagonal: at most one per notice n-gram, even with duplicate input rows."""
    diagonal = F.expr("position - notice_position AS diagonal")
    votes = hits.groupBy("key", "notice", "label", "notice_words", diagonal).agg(
        *exprs("collect_set(array(position, notice_position)) AS votes")
    )
    return votes.selectExpr(
        "*", f"size(votes) = notice_words - {NGRAM_SIZE - 1} AS verbatim"
    ).filter(f"verbatim OR notice_words >= {MIN_WORDS_FOR_FUZZY_MATCH}")


def _merge_diagonals(diagonals: DataFrame, most_drift: int) -> DataFrame:
    """Merge neighbouring diagonals into bands. Each verbatim diagonal forms its own band."""
    window = "OVER (PARTITION BY key, notice, verbatim ORDER BY diagonal)"
    is_band_start = f"verbatim OR diagonal - lag(diagonal) {window} > {most_drift}"
    with_band_ids = diagonals.selectExpr("*", f"{is_band_start} AS opens").selectExpr(
        "*", f"count_if(opens) {window} AS band"
    )
    return with_band_ids.groupBy(
        "key", "notice", "verbatim", "band", "label", "notice_words"
    ).agg(*exprs("flatten(collect_list(votes)) AS votes"))


def _filter_by_coverage(bands: DataFrame, min_coverage: float) -> DataFrame:
    """Keep the bands whose longest chain of votes, in order in both document and notice, reaches ``min_coverage``."""

    def find_longest_chains(votes: pa.Array) -> pa.Array:
        return pa.array(
            [_longest_chain(band) for band in votes.to_pylist()], _CHAIN_TYPE
        )

    chain = F.arrow_udf(
        find_longest_chains, "first_word long, last_word long, matched long"
    )("votes")
    return (
        bands.filter(f"{NGRAM_SIZE} * size(votes) / notice_words >= {min_coverage!r}D")
        .select("*", expand_struct(chain))
        .selectExpr(
            "*",
            "matched / greatest(notice_words, last_word - first_word + 1) AS coverage",
        )
        .filter(f"coverage >= {min_coverage!r}D")
    )


def _longest_chain(votes: list[list[int]]) -> tuple[int, int, int]:
    """Return (first word, last word, matched word count) of the longest subsequence increasing in both positions."""
    tail_positions, tail_nodes = [], []
    for position, notice_position in sorted(
        votes, key=lambda vote: (vote[0], -vote[1])
    ):
        length = bisect_left(tail_positions, notice_position)
        if tail_positions[length : length + 1] != [notice_position]:
            tail_positions[length : length + 1] = [notice_position]
            tail_nodes[length : length + 1] = [
                (
                    (position, notice_position),
                    tail_nodes[length - 1] if length else None,
                )
            ]
    chain, node = [], tail_nodes[-1]
    while node:
        vote, node = node
        chain.append(vote)
    increments = (
        min(NGRAM_SIZE, later[0] - earlier[0], later[1] - earlier[1])
        for later, earlier in pairwise(chain)
    )
    return chain[-1][0], chain[0][0] + NGRAM_SIZE - 1, NGRAM_SIZE + sum(increments)
