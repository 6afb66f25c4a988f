"""Language identification using unigram models over the subword pieces of a fixed public vocabulary.

Each language has its own piece probabilities. A text's likelihood is summed over all segmentations of its words, so
it does not depend on any single tokenisation, and unseen words are scored by their subwords.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.functions.sql import exprs, string_literal_list
from loanloom.llm.arrays import (
    lengths_to_offsets,
    byte_lookup_table,
    split_ranges,
    to_buffers,
    to_list_array,
    parent_indices,
    concat_ranges,
    to_struct_array,
    runs,
    to_binary_array,
)
from loanloom.llm.documents import (
    VALID_TEXT,
    stratified_sample,
    expand_struct,
    pack_documents,
    text_udf,
    unpack_documents,
)
from loanloom.llm.lattice import (
    MAX_WORD_BYTES,
    Lattices,
    Trie,
    piece_count,
    build_piece_trie,
)
from loanloom.llm.vocabularies import read_pieces
from loanloom.scratch import cached

UNDETERMINED = "und"
DOCS_PER_LANGUAGE = 2_000
EM_ITERATIONS = 3
MIN_SCORE = 0.65
# Fraction of each language's probability mass spread uniformly, so a piece unseen in all languages favours none.
SMOOTHING = 0.01

WORDS_PER_BATCH = 10_000
SLICE_BYTES = 4 * 2**20

_IS_WORD_BYTE = byte_lookup_table([*range(ord("a"), ord("z") + 1), *range(0x80, 0x100)])


class LanguageModel(NamedTuple):
    """Fitted unigram models. ``probabilities`` has shape (pieces, languages): 0.4 MB per language for 50,000 pieces."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    probabilities: np.ndarray
    trie: Trie


def fit_language_model(
    docs: DataFrame,
    vocabulary_file: str | Path | None = None,
    docs_per_language: int = DOCS_PER_LANGUAGE,
    num_iterations: int = EM_ITERATIONS,
) -> LanguageModel:
    """Fit a model to ``text`` and ``lang`` by expectation maximisation. Rows with a null ``lang`` are ignored.

    Args:
        vocabulary_file: a tiktoken rank file, whose pieces are used unchanged.
        docs_per_language: the sample size used to fit each language's piece probabilities. Priors use all rows.
    """
    trie = build_piece_trie(read_pieces(vocabulary_file))
    sample, doc_counts = stratified_sample(
        docs.select("doc_id", "lang", "text"), "lang", docs_per_language
    )
    counts = np.zeros((piece_count(trie), len(doc_counts)))
    if doc_counts:
        words = sample.select(
            F.expr(
                f"array_position(array({string_literal_list(doc_counts)}), lang) - 1 AS language"
            ),
            F.explode(text_udf(_word_lists, "array<binary>")(F.expr(VALID_TEXT))).alias(
                "word"
            ),
        )
        num_partitions = docs.sparkSession.sparkContext.defaultParallelism
        with cached(words.groupBy("language", "word").count()) as word_counts:
            for _ in range(num_iterations):
                counts = _expected_piece_counts(
                    word_counts.coalesce(num_partitions),
                    _smoothed_probabilities(counts),
                    trie,
                )
    return LanguageModel(
        tuple(doc_counts),
        np.log(list(doc_counts.values())),
        _smoothed_probabilities(counts),
        trie,
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the most likely language of each full ``text`` as ``lang_pred``, and its posterior probability as ``score``.

    Only the text is used, and ties are broken by language name. Null texts and texts without letters get 'und' with
    score 0, as do all texts if the model has no languages. Duplicate rows are preserved, and input columns with the
    same name as an output column are overwritten.
    """
    return unpack_documents(_pack_with_predictions(docs, model), "lang_pred", "score")


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return the unchanged rows identified as one of ``languages`` (any by default) with at least ``min_score``."""
    is_target_language = F.col("lang_pred").isin(
        *(model.languages if languages is None else languages)
    )
    return unpack_documents(
        _pack_with_predictions(docs, model).filter(
            is_target_language & (F.col("score") >= min_score)
        )
    )


def _pack_with_predictions(docs: DataFrame, model: LanguageModel) -> DataFrame:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))
    predict = text_udf(
        lambda texts: _predict_languages(texts, *broadcast_model.value),
        "lang_pred string, score double",
        SLICE_BYTES,
    )
    return pack_documents(docs, expand_struct(predict(F.expr(VALID_TEXT))))


def _smoothed_probabilities(counts: np.ndarray) -> np.ndarray:
    uniform = 1 / len(counts)
    totals = counts.sum(axis=0)
    frequencies = np.divide(
        counts, totals, out=np.full(counts.shape, uniform), where=totals > 0
    )
    return (1 - SMOOTHING) * frequencies + SMOOTHING * uniform


def _expected_piece_counts(
    word_counts: DataFrame, probabilities: np.ndarray, trie: Trie
) -> np.ndarray:
    """Run one E-step. At most one row per piece and language is collected to the driver."""
    broadcast_model = word_counts.sparkSession.sparkContext.broadcast(
        (probabilities, trie)
    )
    partial_counts = word_counts.mapInArrow(
        partial(_count_partition_pieces, broadcast_model),
        "piece long, language long, uses double",
    )
    totals = (
        partial_counts.groupBy("piece", "language")
        .agg(*exprs("sum(uses) AS uses"))
        .toArrow()
    )
    broadcast_model.unpersist()
    counts = np.zeros(probabilities.shape)
    counts[totals["piece"].to_numpy(), totals["language"].to_numpy()] = totals[
        "uses"
    ].to_numpy()
    return counts


def _count_partition_pieces(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    probabilities, trie = shared.value
    counts = np.zeros(probabilities.shape)
    for batch in batches:
        for language in batch["language"].unique().to_pylist():
            word_counts = batch.filter(pc.equal(batch["language"], language))
            lattices = Lattices(word_counts["word"], trie)
            counts[:, language] += lattices.expected_counts(
                probabilities[:, language].copy(), word_counts["count"].to_numpy()
            )
    pieces, languages = np.nonzero(counts)
    yield pa.record_batch(
        {"piece": pieces, "language": languages, "uses": counts[pieces, languages]}
    )


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the lower-cased words (runs of ASCII letters and non-ASCII characters) and each text's offsets into them.

    Words are prefixed with a space to match the vocabulary's pieces. Runs that exceed ``MAX_WORD_BYTES`` are split
    into several words, so scripts without spaces are also scored in full.
    """
    data, offsets = to_buffers(pc.utf8_lower(texts))
    starts, ends, run_offsets = runs(_IS_WORD_BYTE[data], offsets)
    prefixed_offsets = lengths_to_offsets(ends - starts + 1)
    prefixed = data[concat_ranges(starts - 1, np.diff(prefixed_offsets))]
    prefixed[prefixed_offsets[:-1]] = ord(" ")
    word_starts, _, word_offsets = split_ranges(
        prefixed_offsets[:-1], prefixed_offsets[1:], MAX_WORD_BYTES
    )
    return (
        to_binary_array(prefixed, np.append(word_starts, len(prefixed))),
        word_offsets[run_offsets],
    )


def _word_lists(texts: pa.Array) -> pa.Array:
    words, offsets = _split_words(texts)
    return to_list_array(words.cast(pa.binary()), offsets)


def _predict_languages(
    texts: pa.Array,
    languages: Sequence[str],
    log_priors: np.ndarray,
    probabilities: np.ndarray,
    trie: Trie,
) -> pa.Array:
    predictions = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    rows_with_letters = np.flatnonzero(pc.match_substring_regex(texts, r"\pL"))
    if len(languages) and len(rows_with_letters):
        log_joint = log_priors + _log_likelihoods(
            texts.take(rows_with_letters), probabilities, trie
        )
        predictions[rows_with_letters] = np.array(languages, object)[
            log_joint.argmax(axis=1)
        ]
        scores[rows_with_letters] = 1 / np.exp(
            log_joint - log_joint.max(axis=1, keepdims=True)
        ).sum(axis=1)
    return to_struct_array(lang_pred=pa.array(predictions, pa.string()), score=scores)


def _log_likelihoods(
    texts: pa.Array, probabilities: np.ndarray, trie: Trie
) -> np.ndarray:
    """Return log-likelihoods of shape (texts, languages). Each distinct word is scored only once."""
    words, offsets = _split_words(texts)
    encoded = words.dictionary_encode()
    batches = (
        encoded.dictionary[start : start + WORDS_PER_BATCH]
        for start in range(0, len(encoded.dictionary), WORDS_PER_BATCH)
    )
    word_scores = np.concatenate(
        [Lattices(batch, trie).log_likelihoods(probabilities) for batch in batches]
    )
    word_ids = encoded.indices.to_numpy()
    text_indices = parent_indices(offsets)
    return np.column_stack(
        [
            np.bincount(text_indices, column[word_ids], len(texts))
            for column in word_scores.T
        ]
    )
