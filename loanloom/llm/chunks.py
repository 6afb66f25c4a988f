"""Deduplicate the chunks in a batch of texts so each is encoded only once.

A byte-level BPE tokenizer never merges across pre-tokenized words. A *chunk* is the text between two word
boundaries that hold regardless of context and can be detected from the raw bytes.
"""

from collections.abc import Callable, Collection, Iterable, Iterator
from string import ascii_letters, digits, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from loanloom.llm.arrays import (
    IS_SPACE,
    byte_lookup_table,
    to_buffers,
    list_offsets,
    to_list_array,
    iter_batch_slices,
    slices,
    to_binary_array,
)

# Chunks are deduplicated within this many bytes of text. Memory usage is about six times this size.
SHARED_BYTES = 16 * 2**20
CHUNKS_PER_BATCH = 10_000
BYTES_PER_BATCH = 2**19

_IS_ALPHANUMERIC = byte_lookup_table((ascii_letters + digits).encode())
_IS_PUNCTUATION = byte_lookup_table(punctuation.encode())
# The second-to-last UTF-8 byte of each non-ASCII whitespace character.
_IS_UNICODE_SPACE_BYTE = byte_lookup_table(b"\xc2\x9a\x80\x81")

# Maps an array of chunks to a list of token ids per chunk.
ChunkEncoder = Callable[[pa.Array], pa.ListArray]


def encode_by_chunks(
    batches: Iterable[pa.Array], added_tokens: Collection[str], encode: ChunkEncoder
) -> Iterator[pa.ListArray]:
    """Yield each text's token ids in small batches, in input order. ``encode`` receives sorted, distinct chunks."""
    for texts in slices(batches, SHARED_BYTES):
        data, offsets = to_buffers(texts)
        chunks, chunk_offsets = _split_into_chunks(data, offsets, added_tokens)
        encodings = _encode_in_sorted_batches(chunks.dictionary, encode)
        for batch_slice in iter_batch_slices(offsets, BYTES_PER_BATCH):
            batch_offsets = chunk_offsets[batch_slice.start : batch_slice.stop + 1]
            ids = encodings.take(chunks.indices[batch_offsets[0] : batch_offsets[-1]])
            yield to_list_array(
                ids.flatten(), list_offsets(ids)[batch_offsets - batch_offsets[0]]
            )


def as_uint32_bytes(ids: pa.ListArray) -> pa.Array:
    """Serialize each list of ids as little-endian uint32 values, the format that training data loaders memory-map."""
    return to_binary_array(
        ids.flatten().to_numpy().astype("<u4").view(np.uint8), 4 * list_offsets(ids)
    ).cast(pa.binary())


def safe_word_boundaries(data: np.ndarray, added_tokens: Collection[str]) -> np.ndarray:
    """Return a mask of guaranteed word boundaries over byte offsets 0 through ``len(data)``.

    A boundary occurs where whitespace follows non-whitespace, or punctuation follows a letter or digit, unless the
    whitespace or punctuation byte could be part of an added token.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    can_split = ~byte_lookup_table("".join(added_tokens).encode())
    # Pack the four byte classes into bit flags so each byte needs only one lookup.
    flag_table = np.packbits(
        [
            _IS_UNICODE_SPACE_BYTE,
            _IS_ALPHANUMERIC,
            IS_SPACE & can_split,
            _IS_PUNCTUATION & can_split,
        ],
        0,
    )[0]
    unicode_space_bit = 0x80
    alnum_bit = 0x40
    space_bit = 0x20
    punct_bit = 0x10
    for start in range(2, len(data), BYTES_PER_BATCH):
        batch = data[start - 2 : start + BYTES_PER_BATCH]
        flags = flag_table.take(batch)
        prev_bytes = batch[1:-1]
        after_non_space = (prev_bytes > ord(" ")) & (
            (prev_bytes < 0x80) | (flags[:-2] & unicode_space_bit == 0)
        )
        is_punct_boundary = (flags[1:-1] & alnum_bit > 0) & (flags[2:] & punct_bit > 0)
        is_boundary[start : start + len(prev_bytes)] = (
            after_non_space & (flags[2:] & space_bit > 0)
        ) | is_punct_boundary
    return is_boundary


def _split_into_chunks(
    data: np.ndarray, offsets: np.ndarray, added_tokens: Collection[str]
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the dictionary-encoded chunks and each text's offsets into them."""
    is_boundary = safe_word_boundaries(data, added_tokens)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries).dictionary_encode(), np.searchsorted(
        boundaries, offsets
    )


def _encode_in_sorted_batches(chunks: pa.Array, encode: ChunkEncoder) -> pa.ListArray:
    sort_order = pc.sort_indices(chunks)
    sorted_chunks = chunks.take(sort_order).cast(pa.large_string())
    encoded_batches = [
        encode(sorted_chunks[start : start + CHUNKS_PER_BATCH])
        for start in range(0, len(sorted_chunks), CHUNKS_PER_BATCH)
    ]
    return (
        pa.chunked_array(encoded_batches, pa.list_(pa.int32()))
        .combine_chunks()
        .take(pc.sort_indices(sort_order))
    )
