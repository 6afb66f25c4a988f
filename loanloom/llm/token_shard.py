"""File format for a shard of token ids. All numbers are little-endian, and the layout is:

1. the blocks: each holds its Simple-8b words, then its escaped ids, padded to a word boundary;
2. the start offsets of each block's words and escapes, then the end offset of the last block (int64, in words);
3. one ``DOCUMENT_ENTRY`` per document;
4. the ``TRAILER``: the block count, the document count, the byte width of an escaped id, and ``MAGIC``.
"""

import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from loanloom.llm import simple8b
from loanloom.llm.arrays import lengths_to_offsets, concat_ranges
from loanloom.llm.simple8b import BLOCK_IDS

MAGIC = b"S8BTOK01"
TRAILER = "<qqq8s"
TRAILER_BYTES = struct.calcsize(TRAILER)
DOCUMENT_ENTRY = np.dtype([("doc_id", "<i8"), ("id_is_null", "?"), ("n_tokens", "<u4")])
IDS_PER_STEP = 256 * BLOCK_IDS


class ShardWriter:
    """Streams token ids to a shard file. Only the offsets are kept in memory."""

    def __init__(self, sink: pa.NativeFile, id_bytes: int):
        self._sink = sink
        self._id_type = np.dtype(f"<u{id_bytes}")
        self._section_words = [np.zeros(0, np.int64)]

    def write_ids(self, id_batches: Iterable[np.ndarray]) -> None:
        """Write all of the shard's ids, given as consecutive batches of any length."""
        for ids in _rebatch_ids(id_batches, self._id_type):
            blocks = simple8b.encode(ids)
            escapes_per_word = 8 // self._id_type.itemsize
            section_lengths = np.column_stack(
                [blocks.word_counts, -(-blocks.escape_counts // escapes_per_word)]
            ).ravel()
            offsets = lengths_to_offsets(section_lengths)
            words = np.zeros(offsets[-1], "<u8")
            words[concat_ranges(offsets[:-1:2], blocks.word_counts)] = blocks.words
            words.view(self._id_type)[
                concat_ranges(escapes_per_word * offsets[1::2], blocks.escape_counts)
            ] = blocks.escapes
            self._sink.write(words.tobytes())
            self._section_words.append(section_lengths)

    def finish(self, doc_ids: pa.Array, token_counts: np.ndarray) -> None:
        """Write the footer: block offsets, document entries and trailer."""
        offsets = lengths_to_offsets(np.concatenate(self._section_words)).astype("<i8")
        entries = np.rec.fromarrays(
            [doc_ids.fill_null(0), doc_ids.is_null(), token_counts], DOCUMENT_ENTRY
        )
        trailer = struct.pack(
            TRAILER, len(offsets) // 2, len(entries), self._id_type.itemsize, MAGIC
        )
        self._sink.write(offsets.tobytes() + entries.tobytes() + trailer)


class ShardReader:
    """Random-access shard reader, usable without Spark. Document n spans ``bounds[n]`` to ``bounds[n + 1]``."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        trailer_start = source.size() - TRAILER_BYTES
        if trailer_start < 0 or not (
            trailer := source.read_at(TRAILER_BYTES, trailer_start)
        ).endswith(MAGIC):
            raise ValueError("the file is cut off, or isn't a token file")
        n_blocks, n_documents, id_bytes, _ = struct.unpack(TRAILER, trailer)
        entry_bytes = n_documents * DOCUMENT_ENTRY.itemsize
        offset_bytes = 8 * (2 * n_blocks + 1)
        entries = np.frombuffer(
            source.read_at(entry_bytes, trailer_start - entry_bytes), DOCUMENT_ENTRY
        )
        self._offsets = np.frombuffer(
            source.read_at(offset_bytes, trailer_start - entry_bytes - offset_bytes),
            "<i8",
        )
        self._id_type = np.dtype(f"<u{id_bytes}")
        self.doc_ids = pa.array(
            entries["doc_id"].copy(), mask=entries["id_is_null"].copy()
        )
        self.bounds = lengths_to_offsets(entries["n_tokens"])

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the ids at token positions ``[start, stop)``, reading only the blocks that contain them."""
        first_block, offset_in_block = divmod(start, BLOCK_IDS)
        offsets = self._offsets[2 * first_block : 2 * -(-stop // BLOCK_IDS) + 1]
        words = np.frombuffer(
            self._source.read_at(8 * (offsets[-1] - offsets[0]), 8 * offsets[0]), "<u8"
        )
        is_escape_word = np.repeat(
            np.arange(len(offsets) - 1) % 2 == 1, np.diff(offsets)
        )
        # Zero fits every slot and is never escaped, so any zero here is padding.
        escapes = words[is_escape_word].view(self._id_type)
        return simple8b.decode(words[~is_escape_word], escapes[escapes > 0])[
            offset_in_block : offset_in_block + stop - start
        ]


def _rebatch_ids(
    id_batches: Iterable[np.ndarray], id_type: np.dtype
) -> Iterator[np.ndarray]:
    """Yield the ids in block-aligned batches of ``IDS_PER_STEP``, followed by any remainder."""
    buffer = np.zeros(0, id_type)
    for batch in id_batches:
        buffer = np.concatenate([buffer, batch.astype(id_type)])
        while len(buffer) >= IDS_PER_STEP:
            yield buffer[:IDS_PER_STEP]
            buffer = buffer[IDS_PER_STEP:]
    if len(buffer):
        yield buffer
