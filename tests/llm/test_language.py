from collections import Counter
from math import log, prod
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from loanloom.llm.jobs import language_predictions, read_table
from loanloom.llm.language import (
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from loanloom.llm.lattice import MAX_WORD_BYTES, Lattices, build_piece_trie
from tests.llm.corpora import (
    SYLLABLES,
    row_multiset,
    documents,
    generate_text,
    with_conflicting_columns,
)

VOCABULARY = [b"ab", b"ba", b"aba", b"abab", b"bbbb", b"cab"]
PIECES = sorted({*VOCABULARY, *(bytes([byte]) for byte in range(256))})
WORDS = [b"a", b"abab", b"bbbbb", b"cababab", b"ca", b"ababababa"]


def segmentations(word):
    if not word:
        yield ()
    for piece_id, piece in enumerate(PIECES):
        if word.startswith(piece):
            yield from ((piece_id, *rest) for rest in segmentations(word[len(piece) :]))


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, generate_text(seed, 80, lang), lang)
        for lang in SYLLABLES
        for seed in range(30)
    ]
    return fit_language_model(documents(spark, rows), docs_per_language=20)


def test_forward_algorithm_sums_all_segmentations():
    probs = np.random.default_rng(0).dirichlet(np.ones(len(PIECES)), 2).T
    expected = [
        [
            log(sum(prod(lang_probs[list(seg)]) for seg in segmentations(word)))
            for lang_probs in probs.T
        ]
        for word in WORDS
    ]
    actual = Lattices(pa.array(WORDS), build_piece_trie(VOCABULARY)).log_likelihoods(
        probs
    )
    assert actual == pytest.approx(np.array(expected))


def test_expected_counts_average_over_all_segmentations():
    probs = np.random.default_rng(0).dirichlet(np.ones(len(PIECES)))
    expected = np.zeros(len(PIECES))
    for occurrences, word in enumerate(WORDS):
        weights = {seg: prod(probs[list(seg)]) for seg in segmentations(word)}
        for seg, weight in weights.items():
            np.add.at(expected, list(seg), occurrences * weight / sum(weights.values()))
    actual = Lattices(pa.array(WORDS), build_piece_trie(VOCABULARY)).expected_counts(
        probs, np.arange(len(WORDS))
    )
    assert actual == pytest.approx(expected)


def test_max_length_low_probability_word_does_not_underflow():
    lattices = Lattices(pa.array([b"z" * MAX_WORD_BYTES]), build_piece_trie(VOCABULARY))
    assert lattices.log_likelihoods(np.full((len(PIECES), 1), 1e-8))[
        0, 0
    ] == pytest.approx(MAX_WORD_BYTES * log(1e-8))


def test_job_flags_held_out_fold_and_texts_without_letters(any_corpus):
    spark, corpus_dir, rows = any_corpus
    expected = Counter(
        (
            doc_id,
            doc_id is not None and crc32(b"%d" % doc_id) % 5 == 0,
            any(map(str.isalpha, text or "")),
            True,
        )
        for doc_id, text in rows
    )
    predictions_df = language_predictions(spark, corpus_dir)
    assert (
        row_multiset(
            predictions_df,
            "doc_id",
            "held_out",
            "lang_pred <> 'und'",
            "score BETWEEN 0 AND 1",
        )
        == expected
    )


def test_held_out_accuracy(spark, sample_corpus):
    held_out_df = language_predictions(spark, str(sample_corpus)).filter("held_out")
    joined_df = held_out_df.join(
        read_table(spark, str(sample_corpus), "documents"), "doc_id"
    )
    assert joined_df.selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.99


def test_prediction_uses_full_text_and_ignores_label(spark, model):
    docs_df = documents(
        spark,
        [
            (
                1,
                generate_text(90, 2_000, "de") + " " + generate_text(91, 30_000, "fr"),
                "de",
            )
        ],
    )
    assert row_multiset(identify_languages(docs_df, model), "lang_pred") == {("fr",): 1}


def test_filter_returns_only_high_confidence_target_language_rows_unchanged(
    spark, model
):
    rows = [
        (1, generate_text(70, 40), None),
        (2, generate_text(71, 40, "de")),
        (3, generate_text(72, 40, "fr")),
        (4, "мир"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*rows, rows[0], (5, "123"), (6, None)])
    )
    assert row_multiset(
        filter_by_language(docs_df, model, ["en", "de"])
    ) == row_multiset(docs_df.filter("doc_id <= 2"))


def test_model_trained_without_labels_predicts_undetermined(spark):
    docs_df = documents(spark, [(1, generate_text(1, 40), None)])
    assert row_multiset(
        identify_languages(docs_df, fit_language_model(docs_df)), "lang_pred", "score"
    ) == {("und", 0): 1}
