"""Encode and decode documents with a byte-level BPE tokenizer file.

Token ids match those of the tokenizers library with ``add_special_tokens=False``. That library is used only for
pre-tokenization, so character classes stay consistent with it; ``TrieEncoder`` applies the merges.

All functions preserve duplicate rows, pass other columns through, and overwrite columns that share an output name.
"""

import json
import re
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from loanloom.llm.arrays import (
    to_buffers,
    list_offsets,
    iter_batch_slices,
    to_struct_array,
    to_binary_array,
)
from loanloom.llm.bpe_trie import TrieEncoder
from loanloom.llm.chunks import as_uint32_bytes, encode_by_chunks
from loanloom.llm.documents import (
    VALID_TEXT,
    expand_struct,
    pack_documents,
    unpack_documents,
)
from loanloom.llm.vocabularies import read_byte_bpe

IDS_PER_BATCH = 2**20

# Byte-level vocabularies map these bytes to their own code points, and the rest to consecutive ones from U+0100.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_SYMBOL_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(0x100 + index): byte
    for index, byte in enumerate(sorted(set(range(0x100)) - set(_PRINTABLE_BYTES)))
}


def encode_documents(
    docs: DataFrame, tokenizer_file: str | Path | None = None
) -> DataFrame:
    """Tokenize ``text`` without truncation and add the result as ``token_ids``.

    Null or empty text yields an empty list, added tokens in the text map to their ids, and invalid UTF-8 is
    replaced with U+FFFD.
    """
    tokenizer = docs.sparkSession.sparkContext.broadcast(read_byte_bpe(tokenizer_file))

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _Encoder(tokenizer.value)(batches)

    return docs.withColumn(
        "token_ids", F.arrow_udf(encode, "array<int>")(F.expr(VALID_TEXT))
    )


def decode_documents(
    df: DataFrame, tokenizer_file: str | Path | None = None
) -> DataFrame:
    """Decode ``token_ids`` and add the resulting text as ``decoded``.

    Special tokens are included, null and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    A null list decodes to an empty string.
    """
    tokenizer = df.sparkSession.sparkContext.broadcast(read_byte_bpe(tokenizer_file))

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = _Decoder(tokenizer.value)
        return (
            decoder(ids[batch_slice])
            for ids in batches
            for batch_slice in iter_batch_slices(list_offsets(ids), IDS_PER_BATCH)
        )

    return df.withColumn("decoded", F.arrow_udf(decode, "string")("token_ids"))


def round_trip(docs: DataFrame, tokenizer_file: str | Path | None = None) -> DataFrame:
    """Encode and decode in one pass to audit a tokenizer, adding ``token_bytes`` and ``decoded``.

    ``token_bytes`` holds the ids from ``encode_documents`` as little-endian unsigned 32-bit integers.
    """
    tokenizer = docs.sparkSession.sparkContext.broadcast(read_byte_bpe(tokenizer_file))

    def encode_and_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = _Decoder(tokenizer.value)
        for ids in _Encoder(tokenizer.value)(batches):
            yield to_struct_array(
                token_bytes=as_uint32_bytes(ids), decoded=decoder(ids)
            )

    results = F.arrow_udf(encode_and_decode, "token_bytes binary, decoded string")(
        F.expr(VALID_TEXT)
    )
    return unpack_documents(
        pack_documents(docs, expand_struct(results)), "token_bytes", "decoded"
    )


class _Encoder:
    """Encodes batches of texts as token ids."""

    def __init__(self, tokenizer_json: str):
        tokenizer = json.loads(tokenizer_json)
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in tokenizer["model"]["merges"]
        ]
        self._merger = TrieEncoder(tokenizer["model"]["vocab"], merges)
        self._added = {
            token["content"]: token["id"] for token in tokenizer["added_tokens"]
        }
        added_token_pattern = (
            "|".join(map(re.escape, sorted(self._added, key=len, reverse=True)))
            or "(?!)"
        )
        self._split_at_added = re.compile(f"({added_token_pattern})").split
        self._split_into_words = ByteLevel(add_prefix_space=False).pre_tokenize_str

    def __call__(self, batches: Iterator[pa.Array]) -> Iterator[pa.ListArray]:
        return encode_by_chunks(batches, self._added, self._encode_chunks)

    def _encode_chunks(self, chunks: pa.Array) -> pa.ListArray:
        parts_per_chunk = [self._parts(chunk) for chunk in chunks.to_pylist()]
        encodings = self._merger.encode(
            part
            for part in chain.from_iterable(parts_per_chunk)
            if isinstance(part, str)
        )
        encodings |= {added_id: [added_id] for added_id in self._added.values()}
        return pa.array(
            [
                [token_id for part in parts for token_id in encodings[part]]
                for parts in parts_per_chunk
            ],
            pa.list_(pa.int32()),
        )

    def _parts(self, chunk: str) -> list[str | int]:
        """Pre-tokenize a chunk into words in the byte-level alphabet, interleaved with added token ids."""
        parts = []
        for fragment in self._split_at_added(chunk):
            if fragment in self._added:
                parts.append(self._added[fragment])
            else:
                parts += [word for word, _ in self._split_into_words(fragment)]
        return parts


class _Decoder:
    """Decodes lists of token ids to text."""

    def __init__(self, tokenizer_json: str):
        tokenizer = json.loads(tokenizer_json)
        token_to_id = tokenizer["model"]["vocab"] | {
            token["content"]: token["id"] for token in tokenizer["added_tokens"]
        }
        id_to_bytes = {
            token_id: _token_bytes(token) for token, token_id in token_to_id.items()
        }
        self._unknown = max(id_to_bytes) + 1
        self._bytes = pa.array(
            [id_to_bytes.get(token_id, b"") for token_id in range(self._unknown + 1)],
            pa.large_binary(),
        )

    def __call__(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(self._unknown).to_numpy()
        data, token_offsets = to_buffers(
            self._bytes.take(
                np.where(ids < 0, self._unknown, np.minimum(ids, self._unknown))
            )
        )
        texts = to_binary_array(data, token_offsets[list_offsets(id_lists)])
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )


def _token_bytes(token: str) -> bytes:
    byte_values = list(map(_SYMBOL_TO_BYTE.get, token))
    return token.encode() if None in byte_values else bytes(byte_values)
