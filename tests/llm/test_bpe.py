import json
import random
from collections import Counter
from hashlib import sha256
from itertools import pairwise, product

import numpy as np
import pytest

from loanloom.llm.bpe import decode_documents, encode_documents
from loanloom.llm.bpe_trie import TrieEncoder
from loanloom.llm.jobs import bpe_round_trip
from loanloom.llm.vocabularies import read_byte_bpe
from loanloom.session import create_local_dataframe
from tests.llm.corpora import row_multiset, documents, with_conflicting_columns

SPACES = " \n\t\r\x0b\x1c\x85\xa0\u1680\u2003\u205f\u3000"
FRAGMENTS = [*SPACES, *"'sdaé1²!.<|>日😀\u0301\u0558", "  ", "'ll", "<|endoftext|>"]


def reference_bpe_merge(word, merges):
    tokens = list(word)
    while candidates := [
        (merges.index(pair), pos)
        for pos, pair in enumerate(pairwise(tokens))
        if pair in merges
    ]:
        _, pos = min(candidates)
        tokens[pos : pos + 2] = [tokens[pos] + tokens[pos + 1]]
    return tokens


@pytest.mark.parametrize("seed", range(20))
def test_trie_encoder_matches_reference_bpe(seed):
    rng = random.Random(seed)
    tokens = ["a", "b"]
    merges = []
    while len(merges) < 14:
        left, right = rng.choices(tokens, k=2)
        if left + right not in tokens and len(left + right) < 7:
            merges.append((left, right))
            tokens.append(left + right)
    words = [
        "".join(letters)
        for length in range(10)
        for letters in product("ab", repeat=length)
    ]
    words = rng.choices(words, k=700) + ["a" * 201]
    encodings = TrieEncoder(
        {token: token_id for token_id, token in enumerate(tokens)}, merges
    ).encode(words)
    actual = {
        word: [tokens[token_id] for token_id in ids] for word, ids in encodings.items()
    }
    assert actual == {word: reference_bpe_merge(word, merges) for word in words}


def test_job_matches_tokenizers_library(any_corpus, library_tokenizer):
    spark, corpus_dir, rows = any_corpus
    expected = Counter()
    for doc_id, text in rows:
        ids = library_tokenizer.encode(text or "", add_special_tokens=False).ids
        payloads = (
            np.array(ids, "<u4").tobytes(),
            library_tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        expected[
            doc_id, len(ids), *(sha256(payload).hexdigest() for payload in payloads)
        ] += 1
    assert row_multiset(bpe_round_trip(spark, corpus_dir)) == expected


def test_round_trips_random_whitespace_unicode_and_added_tokens(
    spark, library_tokenizer
):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 25))) for _ in range(6000)]
    docs_df = with_conflicting_columns(documents(spark, list(enumerate(texts))))
    rows = (
        decode_documents(encode_documents(docs_df))
        .select("text", "token_ids", "decoded", "tokens")
        .collect()
    )
    assert len(rows) == len(texts)
    for text, ids, decoded, passthrough in rows:
        assert (ids, decoded, passthrough) == (
            library_tokenizer.encode(text, add_special_tokens=False).ids,
            text,
            "tokens",
        )


def test_decode_handles_invalid_utf8_and_unknown_ids(spark, library_tokenizer):
    rng = random.Random(0)
    id_lists = [[*rng.choices(range(300), k=12), 50256, 70_000] for _ in range(500)]
    df = create_local_dataframe(
        spark,
        [(ids,) for ids in [*id_lists, None, [], [None, -1]]],
        "token_ids array<int>",
    )
    expected = [
        library_tokenizer.decode(ids, skip_special_tokens=False) for ids in id_lists
    ] + [""] * 3
    assert row_multiset(decode_documents(df), "decoded") == Counter(
        (text,) for text in expected
    )


def test_rejects_tokenizer_with_normalizer(tmp_path):
    (tmp_path / "lower.json").write_text(
        json.dumps(json.loads(read_byte_bpe()) | {"normalizer": {"type": "NFC"}})
    )
    with pytest.raises(ValueError, match="not a plain byte-level BPE"):
        read_byte_bpe(tmp_path / "lower.json")
