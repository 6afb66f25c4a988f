import random
from collections import Counter
from hashlib import sha256
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loanloom.llm import suffix_arrays
from loanloom.llm.anchors import WINDOWS_PER_BATCH, split_into_segments
from loanloom.llm.arrays import lengths_to_offsets
from loanloom.llm.jobs import repeat_removal
from loanloom.llm.repeats import find_repeated_spans, remove_repeats
from loanloom.llm.suffix_arrays import (
    build_lcp_array,
    find_repeated_windows,
    build_suffix_array,
)
from tests.llm.corpora import (
    row_multiset,
    documents,
    generate_text,
    with_conflicting_columns,
)

REPETITIVE_BYTES = st.lists(
    st.sampled_from([b"\x00", b"\xff", b"ab", b"a" * 9, b"abc" * 5]), max_size=40
).map(b"".join)


def sliding_windows(text, window):
    return (text[i : i + window] for i in range(len(text) - window + 1))


def reference_remove_repeats(texts, window):
    """Yield the removed spans and the remaining bytes for each text."""
    counts = Counter(
        hash(ngram) for text in texts for ngram in sliding_windows(text, window)
    )
    for text in texts:
        is_removed = np.zeros(len(text), bool)
        for i, ngram in enumerate(sliding_windows(text, window)):
            if counts[hash(ngram)] > 1:
                is_removed[i : i + window] = True
        boundaries = np.flatnonzero(
            np.diff(is_removed, prepend=False, append=False)
        ).tolist()
        yield list(zip(boundaries[::2], boundaries[1::2])), np.frombuffer(
            text, np.uint8
        )[~is_removed].tobytes()


@settings(deadline=None, database=None)
@given(st.one_of(REPETITIVE_BYTES, st.binary(max_size=400)), st.integers(1, 60))
def test_suffix_and_lcp_arrays_match_brute_force(text, max_lcp):
    data = np.frombuffer(text, np.uint8)
    expected = sorted(range(len(text)), key=lambda i: text[i:])
    suffix_array = build_suffix_array(data)
    assert list(suffix_array) == expected
    expected_lcp = [
        min(len(commonprefix([text[a:], text[b:]])), max_lcp)
        for a, b in pairwise([len(text), *expected])
    ]
    assert list(build_lcp_array(data, suffix_array, max_lcp)) == expected_lcp


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(REPETITIVE_BYTES, st.sampled_from([1, 1, 1, 300])), max_size=9),
    st.integers(1, 30),
)
def test_finds_repeats_within_and_across_shards(entries, window):
    texts = [text for text, _ in entries]
    copies = np.array([count for _, count in entries], int)
    counts = Counter(
        ngram
        for text, count in entries
        for ngram in [*sliding_windows(text, window)] * min(count, 2)
    )
    expected = [
        counts[text[i : i + window]] > 1 for text in texts for i in range(len(text))
    ]
    data = np.frombuffer(b"".join(texts), np.uint8)
    offsets = lengths_to_offsets(list(map(len, texts)))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(suffix_arrays, "WINDOWS_PER_SEARCH", 7)
        assert (
            list(find_repeated_windows(data, offsets, copies, window, shard_bytes=150))
            == expected
        )


def test_segments_cover_each_window_once_and_equal_windows_share_an_anchor():
    texts = [
        generate_text(seed % 3, WINDOWS_PER_BATCH // 10).encode()[seed:]
        for seed in range(6)
    ] + [b"", b"short", b"z" * 900]
    data = b"".join(texts)
    segments = split_into_segments(
        np.frombuffer(data, np.uint8),
        lengths_to_offsets(list(map(len, texts))),
        200,
        125,
    )
    ngram_anchors = [
        (ngram, anchor)
        for start, end, anchor, _ in zip(*segments)
        for ngram in sliding_windows(data[start:end], 200)
    ]
    assert [ngram for ngram, _ in ngram_anchors] == [
        ngram for text in texts for ngram in sliding_windows(text, 200)
    ]
    assert len(set(ngram_anchors)) == len(dict(ngram_anchors))
    assert len(segments.starts) < len(data) / 50


def test_job_matches_brute_force_reference(any_corpus):
    spark, folder, rows = any_corpus
    texts = [(text or "").encode() for _, text in rows]
    expected = Counter(
        (
            doc_id,
            len(text),
            len(text) - len(remaining),
            len(spans),
            sha256(remaining).hexdigest(),
        )
        for (doc_id, _), text, (spans, remaining) in zip(
            rows, texts, reference_remove_repeats(texts, 200)
        )
    )
    assert row_multiset(repeat_removal(spark, folder)) == expected


@pytest.mark.parametrize(
    ("window", "group_bytes"), [(8, 2**20), (17, 300), (200, 3000)]
)
def test_handles_skewed_anchors_and_passages_near_window_length(
    spark, window, group_bytes
):
    rng = random.Random(window)
    passage = generate_text(0, 200)
    shared_passages = [passage[: window + rng.randint(-3, 3)] for _ in range(100)] + [
        passage,
        "xy" * (window // 2 + 2),
    ]
    noise = [
        "".join(rng.choices("0123456789", k=rng.randint(0, window)))
        for _ in range(2 * len(shared_passages))
    ]
    texts = [noise.pop() + middle + noise.pop() for middle in shared_passages]
    actual = (
        find_repeated_spans(
            documents(spark, list(enumerate(texts))), window, group_bytes
        )
        .orderBy("doc_id")
        .collect()
    )
    expected = reference_remove_repeats([text.encode() for text in texts], window)
    assert [(row.removed, row.kept) for row in actual] == list(expected)


def test_removal_respects_utf8_boundaries_and_drops_emptied_rows(spark):
    passage = generate_text(1, 60)
    # Each pair of accented letters shares the UTF-8 byte next to the passage, so the repeat starts and ends mid-character.
    rows = [
        (1, f"aé{passage}äb"),
        (2, f"cũ{passage}öd"),
        (3, f" {passage}\n"),
        (4, None),
        (5, ""),
        (6, generate_text(2, 90)),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, *[(7, generate_text(3, 90))] * 2])
    )
    cleaned_df = remove_repeats(docs)
    assert cleaned_df.columns == docs.columns
    expected = [(1, "ab"), (2, "cd"), *rows[3:]]
    assert row_multiset(cleaned_df, "doc_id", "text", "kept") == Counter(
        (*row, "kept") for row in expected
    )
