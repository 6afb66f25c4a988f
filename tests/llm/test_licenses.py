import re
from collections import Counter

import pytest

from loanloom.llm.jobs import license_findings
from loanloom.llm.license_notices import LICENSE_NOTICES
from loanloom.llm.licenses import WORD_PATTERN, scan_licenses
from tests.llm.corpora import row_multiset, documents, generate_text

PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
BASE_COLUMNS = ("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels")
MIT_WORDS = re.findall(
    r"\w+",
    max((notice for label, notice in LICENSE_NOTICES if label == "mit"), key=len),
)


def reference_license_scan(text):
    words = re.findall(WORD_PATTERN, (text or "").encode().lower().decode())
    matches = [
        (pos, label)
        for phrase, label in PHRASES.items()
        for pos in range(len(words))
        if " ".join(words[pos : pos + phrase.count(" ") + 1]) == phrase
    ]
    starts = [pos for pos, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_job_matches_reference_scan(any_corpus):
    spark, corpus_dir, rows = any_corpus
    expected = Counter((doc_id, *reference_license_scan(text)) for doc_id, text in rows)
    assert row_multiset(license_findings(spark, corpus_dir), *BASE_COLUMNS) == expected


def test_handles_adjacent_and_partial_phrases_with_duplicate_rows_and_ids(
    either_spark, tmp_path
):
    texts = [
        "CC-BY-NC cc by nc, cc by cc by nc",
        "under the MIT",
        "under the mit under the mit license",
        "cc by ncé",
    ]
    texts += [
        "Apache\nLicense (Version_2.0) under the MIT License",
        "cc by nc " * 3000 + generate_text(1, 9000) + " cc by nc",
    ]
    rows = [(i // 2 or None, text) for i, text in enumerate(texts)] * 2
    documents(either_spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    expected = Counter((doc_id, *reference_license_scan(text)) for doc_id, text in rows)
    assert (
        row_multiset(license_findings(either_spark, str(tmp_path)), *BASE_COLUMNS)
        == expected
    )


def test_detects_edited_notices_but_not_scrambled_or_partial_ones(spark):
    # The notice is deliberately altered for the test.
    variants = {
        "verbatim": MIT_WORDS,
        "edited": [*MIT_WORDS[:20], "and", "also", *MIT_WORDS[20:40], *MIT_WORDS[43:]],
        "partial": MIT_WORDS[:30],
        "scrambled": [
            word
            for pos in range(0, 64, 8)
            for word in MIT_WORDS[pos + 4 : pos + 8] + MIT_WORDS[pos : pos + 4]
        ],
    }
    rows = [
        (doc_id, " ".join(["filler"] * 100 + words + ["filler"] * 50))
        for doc_id, words in enumerate(variants.values())
    ]
    results = (
        scan_licenses(documents(spark, rows), most_drift=8).orderBy("doc_id").collect()
    )
    (verbatim,), (edited,), partial, scrambled = (row.spans for row in results)
    assert (verbatim.first_word, verbatim.last_word, verbatim.coverage) == (
        100,
        99 + len(MIT_WORDS),
        1,
    )
    assert (edited.first_word, edited.last_word, edited.label) == (
        100,
        98 + len(MIT_WORDS),
        "mit",
    )
    assert (verbatim.verbatim, edited.verbatim) == (True, False)
    assert edited.coverage == pytest.approx(1 - 3 / len(MIT_WORDS))
    assert partial == scrambled == []


def test_rejects_notice_below_minimum_length(spark):
    with pytest.raises(ValueError, match="at least 3 words"):
        scan_licenses(documents(spark, []), [("mit", "MIT License")])
