from collections import Counter
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loanloom.llm import simple8b
from loanloom.llm.jobs import EOS_TOKEN_ID, token_file_contents
from loanloom.llm.token_files import read_token_files, write_token_files
from loanloom.llm.token_shard import IDS_PER_STEP, ShardReader, ShardWriter
from tests.llm.corpora import row_multiset, documents, generate_text


@settings(deadline=None, database=None)
@given(
    st.sampled_from([16, 32]),
    st.lists(st.tuples(st.integers(0, 32), st.integers(1, 300)), max_size=30),
)
def test_simple8b_round_trips_arbitrary_ids(id_bits, runs):
    rng = np.random.default_rng(0)
    chunks = [rng.integers(0, 2 ** min(bits, id_bits), length) for bits, length in runs]
    ids = np.concatenate([[2**id_bits - 1], *chunks]).astype(f"u{id_bits // 8}")
    blocks = simple8b.encode(ids)
    assert np.array_equal(
        simple8b.decode(blocks.words, blocks.escapes)[: len(ids)], ids
    )


@pytest.mark.parametrize("selector", range(2, 14))
def test_max_id_for_bit_width_uses_matching_selector(selector):
    max_id = 2 ** simple8b.WIDTHS[selector] - 2
    ids = np.array([max_id] * simple8b.COUNTS[selector] + [2**31] * 200, np.uint32)
    assert simple8b.encode(ids).words[0] >> simple8b.SELECTOR_SHIFT == selector


def test_outlier_ids_are_escaped_without_increasing_bit_width():
    ids = np.full(simple8b.BLOCK_IDS, 9, np.uint16)
    ids[7::30] = 50_000
    blocks = simple8b.encode(ids)
    assert list(blocks.escapes) == [50_000] * len(ids[7::30])
    assert len(blocks.words) == -(-len(ids) // 15)


def test_shard_supports_arbitrary_range_reads():
    rng = np.random.default_rng(0)
    sink = pa.BufferOutputStream()
    ids = (rng.zipf(1.2, IDS_PER_STEP + 5000) - 1) % 50_257
    writer = ShardWriter(sink, 2)
    writer.write_ids(np.array_split(ids, 7))
    writer.finish(pa.array([None, 4], pa.int64()), np.array([10, len(ids) - 10]))
    buffer = sink.getvalue()
    reader = ShardReader(pa.BufferReader(buffer))
    assert (reader.doc_ids.to_pylist(), list(reader.bounds)) == (
        [None, 4],
        [0, 10, len(ids)],
    )
    for start, stop in [
        (0, len(ids)),
        (1024, 2048),
        (5, 5),
        *np.sort(rng.integers(0, len(ids), (20, 2))),
    ]:
        assert np.array_equal(reader.ids(start, stop), ids[start:stop])
    assert buffer.size < 2 * len(ids)
    with pytest.raises(ValueError, match="cut off"):
        ShardReader(pa.BufferReader(buffer[:-9]))


def test_job_matches_reference_tokenizer_in_doc_id_order(any_corpus, library_tokenizer):
    spark, folder, rows = any_corpus
    encodings = library_tokenizer.encode_batch(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    sequences = [
        np.array([*encoding.ids, EOS_TOKEN_ID], "<u4") for encoding in encodings
    ]
    actual = sorted(
        token_file_contents(spark, folder).collect(), key=lambda row: row.start
    )
    expected = Counter(
        (doc_id, len(ids), crc32(ids)) for (doc_id, _), ids in zip(rows, sequences)
    )
    assert (
        Counter((row.doc_id, row.n_tokens, row.ids_crc32) for row in actual) == expected
    )
    assert [row.start + row.n_tokens for row in actual] == list(
        accumulate(row.n_tokens for row in actual)
    )
    assert actual == sorted(
        actual, key=lambda row: (row.doc_id is not None, row.doc_id or 0)
    )


def test_ignores_orphaned_shards_and_rejects_overwrite(
    spark, tmp_path, library_tokenizer
):
    folder = tmp_path / "token files"
    docs = documents(spark, [(1, generate_text(1, 50))])
    write_token_files(docs, str(folder), 100_000)
    (folder / "shard-000000-abandoned.s8b").write_bytes(
        b"made up: what a lost executor left behind"
    )
    (row,) = read_token_files(spark, str(folder)).collect()
    assert row.token_ids == [
        *library_tokenizer.encode(generate_text(1, 50)).ids,
        100_000,
    ]
    with pytest.raises(FileExistsError):
        write_token_files(docs, str(folder), EOS_TOKEN_ID)
    assert row_multiset(read_token_files(spark, str(folder)), "doc_id") == {(1,): 1}
