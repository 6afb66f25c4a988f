"""Store a corpus as one ordered stream of token ids, in Simple-8b files that executors write and read in parallel.

Every task attempt writes a uniquely named file, and Spark commits the names from successful attempts to the
Parquet table ``manifest``. At worst, a lost executor or a speculative task leaves an orphan file that is never read.
"""

import os
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain
from pathlib import Path
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loanloom.llm.arrays import (
    lengths_to_offsets,
    to_buffers,
    list_offsets,
    to_list_array,
    iter_batch_slices,
    to_binary_array,
)
from loanloom.llm.chunks import as_uint32_bytes, encode_by_chunks, safe_word_boundaries
from loanloom.llm.documents import VALID_TEXT
from loanloom.llm.token_shard import IDS_PER_STEP, ShardReader, ShardWriter
from loanloom.llm.vocabularies import read_byte_bpe
from loanloom.operators.sizing import get_shuffle_partitions
from loanloom.storage.files import HadoopFileStore

MANIFEST = "manifest"
CHUNKS_PER_CALL = 64

_MANIFEST_SCHEMA = "shard long, file string, n_documents long, n_tokens long"


def write_token_files(
    docs: DataFrame, folder: str, end_id: int, tokenizer_file: str | Path | None = None
) -> None:
    """Encode each full ``text`` with the tokenizers library, append ``end_id``, and write sorted by ``doc_id``.

    A null or empty text yields only ``end_id``. Null ids sort first, ties are broken by the hash of the text,
    duplicate rows are all written, and other columns are ignored. An empty input produces an empty manifest.

    Args:
        folder: output directory with no existing token files, accessible to Spark and pyarrow on every executor.
    """
    if not 0 <= end_id < 2**31:
        raise ValueError(f"token ids are from 0 to 2**31 - 1, got the end id {end_id}")
    store = HadoopFileStore(docs.sparkSession, folder)
    tokenizer_json = read_byte_bpe(tokenizer_file)
    if store.exists(MANIFEST):
        raise FileExistsError(f"{store.root} holds token files already")
    store.make_folder("")
    sort_keys = [F.col("doc_id"), F.xxhash64("text")]
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", f"{VALID_TEXT} AS text")
    write_partition = partial(
        _write_shard,
        store.root,
        docs.sparkSession.sparkContext.broadcast(tokenizer_json),
        end_id,
    )
    manifest = (
        texts.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(write_partition, _MANIFEST_SCHEMA)
    )
    manifest.repartition(1).write.parquet(store.locate(MANIFEST))


def read_token_files(
    spark: SparkSession, folder: str, as_bytes: bool = False
) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (its global token offset), ``n_tokens`` and ``token_ids``.

    Args:
        as_bytes: return the ids as little-endian unsigned 32-bit integers in one binary value instead of an array.
    """
    store = HadoopFileStore(spark, folder)
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(store.locate(MANIFEST))
    # The manifest has one small row per file, so an unpartitioned running sum is cheap.
    shard_offsets = manifest.selectExpr(
        "file", "sum(n_tokens) OVER (ORDER BY shard) - n_tokens AS start"
    )
    schema = f"doc_id long, start long, n_tokens long, token_ids {'binary' if as_bytes else 'array<int>'}"
    return shard_offsets.repartition(get_shuffle_partitions(spark)).mapInArrow(
        partial(_read_shards, store.root, as_bytes), schema
    )


def _resolve_filesystem(folder: str, file_name: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style path to a pyarrow filesystem and path."""
    return FileSystem.from_uri(
        quote(f"{folder}/{file_name}", safe=":/@").replace("s3a://", "s3://", 1)
    )


class _LibraryEncoder:
    """Encodes chunks with the tokenizers library."""

    def __init__(self, tokenizer_json: str):
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        added_vocab = {
            token.content: token_id
            for token_id, token in self._tokenizer.get_added_tokens_decoder().items()
        }
        vocab = self._tokenizer.get_vocab() | {
            token.encode(): token_id for token, token_id in added_vocab.items()
        }
        self.added_tokens = list(added_vocab)
        self.greatest_id = max(vocab.values())
        self._token_bytes = np.zeros(self.greatest_id + 1, np.int64)
        self._token_bytes[list(vocab.values())] = list(map(len, vocab))

    def __call__(self, chunks: pa.Array) -> pa.ListArray:
        """Encode the chunks, concatenating them at safe word boundaries to amortize the per-call overhead."""
        data, offsets = to_buffers(chunks)
        keep_boundary = ~safe_word_boundaries(data, self.added_tokens)[offsets]
        keep_boundary[::CHUNKS_PER_CALL] = True
        merged_chunks = (
            to_binary_array(data, offsets[keep_boundary])
            .cast(pa.large_string())
            .to_pylist()
        )
        encodings = self._tokenizer.encode_batch_fast(
            merged_chunks, add_special_tokens=False
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.int32
        )
        return to_list_array(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )


def _write_shard(
    folder: str,
    tokenizer_json: Broadcast,
    end_id: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    encoder = _LibraryEncoder(tokenizer_json.value)
    doc_ids = []
    lengths = []

    def iter_texts() -> Iterator[pa.Array]:
        for batch in chain([first_batch], batches):
            doc_ids.extend(batch["doc_id"].to_pylist())
            yield batch["text"]

    def iter_id_batches() -> Iterator[np.ndarray]:
        for ids in encode_by_chunks(iter_texts(), encoder.added_tokens, encoder):
            offsets = list_offsets(ids)
            lengths.append(np.diff(offsets) + 1)
            yield np.insert(ids.flatten().to_numpy(), offsets[1:], end_id)

    shard_id = TaskContext.get().partitionId()
    file_name = f"shard-{shard_id:06d}-{uuid.uuid4().hex}.s8b"
    filesystem, path = _resolve_filesystem(folder, file_name)
    with filesystem.open_output_stream(path) as sink:
        writer = ShardWriter(sink, 2 if max(end_id, encoder.greatest_id) < 2**16 else 4)
        writer.write_ids(iter_id_batches())
        writer.finish(
            pa.array(doc_ids, pa.int64()), token_counts := np.concatenate(lengths)
        )
    yield pa.record_batch(
        {
            "shard": [shard_id],
            "file": [file_name],
            "n_documents": [len(token_counts)],
            "n_tokens": [token_counts.sum()],
        }
    )


def _read_shards(
    folder: str, as_bytes: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        filesystem, path = _resolve_filesystem(folder, entry["file"])
        with filesystem.open_input_file(path) as source:
            reader = ShardReader(source)
            for batch_slice in iter_batch_slices(reader.bounds, IDS_PER_STEP):
                offsets = reader.bounds[batch_slice.start : batch_slice.stop + 1]
                ids = to_list_array(
                    reader.ids(offsets[0], offsets[-1]).astype(np.int32),
                    offsets - offsets[0],
                )
                yield pa.record_batch(
                    {
                        "doc_id": reader.doc_ids[batch_slice],
                        "start": entry["start"] + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "token_ids": as_uint32_bytes(ids) if as_bytes else ids,
                    }
                )
