"""Exact substring deduplication of long passages in a corpus (Lee et al., "Deduplicating Training Data").

Repeats are detected with suffix arrays. To avoid merging every shard with every other, the texts are split into
segments by their windows' anchors, and all segments with the same anchor are shuffled to one *merge group*:

1. Count the anchors. A segment with a unique anchor can't contain a repeat, so its text is not shuffled.
2. Aggregate identical segments into a count, so any number of copies costs as much as two.
3. Replace skewed anchors (those with too many distinct segments) with longer ones, up to the whole window.
4. Build and merge the shards' suffix arrays in each merge group, and join the repeated windows back to their documents.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.functions.sql import exprs
from loanloom.llm.anchors import MIN_ANCHOR_BYTES, split_into_segments
from loanloom.llm.arrays import (
    lengths_to_offsets,
    to_buffers,
    list_offsets,
    to_list_array,
    parent_indices,
    iter_batch_slices,
    concat_ranges,
    to_struct_array,
    runs,
    to_binary_array,
)
from loanloom.llm.documents import (
    DOCUMENT_KEY,
    SLICE_BYTES,
    TEXT_BYTES,
    expand_struct,
    pack_documents,
    text_udf,
    unpack_documents,
)
from loanloom.llm.suffix_arrays import MAX_SHARD_BYTES, find_repeated_windows
from loanloom.operators.rows import union_all
from loanloom.operators.sizing import (
    estimate_size_bytes,
    compact_small_output,
    get_shuffle_partitions,
)
from loanloom.scratch import materialize, measured

WINDOW_BYTES = 200
# Target text size of a merge group, and the maximum for a single anchor. Sorting it takes about 100 MB.
GROUP_BYTES = 4 * 2**20
# An anchor with more data than the average partition also counts as skewed, unless it is this small.
MIN_SKEWED_BYTES = 2**18
# The window radius (``reach``) is divided by this factor each time skewed anchors are replaced.
WINDOW_RADIUS_DIVISOR = 5

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SPANS_TYPE = "array<struct<start: long, end: long>>"


def find_repeated_spans(
    docs: DataFrame, window: int = WINDOW_BYTES, group_bytes: int = GROUP_BYTES
) -> DataFrame:
    """Add the ``removed`` spans of each ``text``, as byte offsets ``start`` and ``end``, and the ``kept`` bytes.

    A byte is removed if it lies in a window of UTF-8 bytes that also occurs elsewhere, in the same document or
    another; overlaps count, and the first occurrence is removed too. Spans are maximal and sorted by offset. Windows
    never cross documents, so a null, empty or short text is unaffected. Every row is a separate document regardless
    of its id, so duplicate rows have their text removed. Input columns named like an output column are replaced.
    """
    return unpack_documents(
        _remove_repeated_spans(docs, window, group_bytes, whole_characters=False),
        "removed",
        "kept",
    )


def remove_repeats(
    docs: DataFrame, window: int = WINDOW_BYTES, group_bytes: int = GROUP_BYTES
) -> DataFrame:
    """Remove the spans found by ``find_repeated_spans`` from ``text``, extending them to character boundaries.

    Rows left with only whitespace are dropped. Rows without repeated spans are unchanged, including null texts.
    """
    deduplicated = _remove_repeated_spans(
        docs, window, group_bytes, whole_characters=True
    )
    rewritten = deduplicated.selectExpr(
        "doc", "removed", "if(doc.text IS NULL, NULL, string(kept)) AS text"
    )
    return unpack_documents(
        rewritten.filter(r"size(removed) = 0 OR text RLIKE '\\S'"), "text"
    )


def _remove_repeated_spans(
    docs: DataFrame, window: int, group_bytes: int, whole_characters: bool
) -> DataFrame:
    if not MIN_ANCHOR_BYTES <= window <= MAX_SHARD_BYTES // 2:
        raise ValueError(
            f"windows of {MIN_ANCHOR_BYTES} to {MAX_SHARD_BYTES // 2} bytes can be searched, got {window}"
        )
    with _eager_shuffle_cleanup(docs.sparkSession):
        spans = _RepeatSearch(docs, window, group_bytes).repeated_spans()

    def remove_spans_from_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, batch_spans in batches:
            for batch_slice in iter_batch_slices(to_buffers(texts)[1], SLICE_BYTES):
                yield _remove_spans(
                    texts[batch_slice], batch_spans[batch_slice], whole_characters
                )

    docs_with_spans = (
        pack_documents(docs, F.expr(f"{DOCUMENT_KEY} AS key"))
        .join(spans, "key", "left")
        .select("doc", "doc.text", "spans")
    )
    result_col = F.arrow_udf(
        remove_spans_from_batches, f"removed {_SPANS_TYPE}, kept binary"
    )(F.expr(TEXT_BYTES), "spans")
    return docs_with_spans.select("doc", expand_struct(result_col))


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete each step's shuffle files as soon as its result is materialized."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


class _RepeatSearch(NamedTuple):
    """Distributed search for repeats. Both sides of each join are materialized, so AQE can split skewed keys."""

    docs: DataFrame
    window: int
    group_bytes: int

    def repeated_spans(self) -> DataFrame:
        """Return the repeated ``spans`` for each document ``key`` that has any. Spans may overlap."""
        reach = max(1, min(self.window * 5 // 8, self.window - MIN_ANCHOR_BYTES + 1))
        segments = self._pieces_with_shared_anchors(reach)
        occurrence_dfs = []
        distinct_dfs = []
        total_bytes = 0
        while True:
            segment_counts, added_bytes = self._measured(
                segments.groupBy("anchor", "piece").count(),
                "nvl(sum(length(piece)), 0)",
            )
            total_bytes += added_bytes
            skewed_anchors, n_skewed = self._measured(
                self._crowded_anchors(segment_counts, total_bytes).filter(
                    F.lit(reach > 1)
                ),
                "count(*)",
            )
            occurrence_dfs.append(
                segments.join(skewed_anchors, "anchor", "left_anti")
                if n_skewed
                else segments
            )
            distinct_dfs.append(
                segment_counts.join(skewed_anchors, "anchor", "left_anti")
                if n_skewed
                else segment_counts
            )
            if not n_skewed:
                break
            reach = ceil(reach / WINDOW_RADIUS_DIVISOR)
            segments = self._pieces(
                segments.join(skewed_anchors, "anchor", "left_semi").drop("anchor"),
                reach,
            )
        repeats = self._repeats_in_pieces(union_all(distinct_dfs), total_bytes)
        occurrences = union_all(occurrence_dfs).selectExpr(
            "key", "offset", "anchor", "xxhash64(piece) AS piece_hash"
        )
        span_exprs = exprs(
            "collect_set(struct(offset + start AS start, offset + end AS end)) AS spans"
        )
        return self._stored(
            occurrences.join(repeats, ["anchor", "piece_hash"])
            .groupBy("key")
            .agg(*span_exprs)
        )

    def _pieces_with_shared_anchors(self, reach: int) -> DataFrame:
        """Return the segments that could contain a repeat. A document hash collision only adds extra candidates."""
        texts = self.docs.filter(f"octet_length(text) >= {self.window}").selectExpr(
            "xxhash64(doc_id, text) AS document",
            f"{DOCUMENT_KEY} AS key",
            "0L AS offset",
            f"{TEXT_BYTES} AS piece",
        )
        anchors_col = text_udf(
            partial(_anchor_lists, self.window, reach), "array<long>"
        )("piece")
        doc_anchors = materialize(
            texts.select("document", F.explode(anchors_col).alias("anchor"))
        )
        shared_anchors = self._stored(
            doc_anchors.groupBy("anchor").count().filter("count > 1").select("anchor")
        )
        candidates = (
            doc_anchors.join(shared_anchors, "anchor", "left_semi")
            .groupBy("document")
            .agg(F.collect_set("anchor"))
        )
        return self._pieces(
            texts.join(self._stored(candidates.toDF("document", "wanted")), "document"),
            reach,
        )

    def _pieces(self, texts: DataFrame, reach: int) -> DataFrame:
        """Split each ``piece``, located at ``offset`` in document ``key``, into smaller segments.

        If there is a ``wanted`` column, only segments with those anchors are returned.
        """
        schema = f"key {texts.schema['key'].dataType.simpleString()}, offset long, anchor long, piece binary"
        return self._stored(
            texts.mapInArrow(partial(_piece_batches, self.window, reach), schema)
        )

    def _crowded_anchors(self, segments: DataFrame, total_bytes: int) -> DataFrame:
        avg_partition_bytes = total_bytes // get_shuffle_partitions(
            segments.sparkSession
        )
        anchor_sizes = segments.groupBy("anchor").agg(
            *exprs("sum(length(piece)) AS bytes")
        )
        return anchor_sizes.filter(
            f"bytes > {min(self.group_bytes, max(avg_partition_bytes, MIN_SKEWED_BYTES))}"
        ).select("anchor")

    def _repeats_in_pieces(self, segments: DataFrame, total_bytes: int) -> DataFrame:
        n_partitions = get_shuffle_partitions(segments.sparkSession)
        window = self.window
        n_groups = n_partitions * max(
            ceil(total_bytes / self.group_bytes / n_partitions), 1
        )
        group_expr = f"int(pmod(xxhash64(anchor), {n_groups})) AS merge_group"
        partitioned = segments.selectExpr(
            "*", "xxhash64(piece) AS piece_hash", group_expr
        ).repartitionById(n_partitions, "merge_group")
        repeats = partitioned.groupBy("merge_group").applyInArrow(
            lambda group: _find_repeats_in_group(group, window),
            "anchor long, piece_hash long, start long, end long",
        )
        return self._stored(repeats)

    def _stored(self, df: DataFrame) -> DataFrame:
        return materialize(compact_small_output(df, estimate_size_bytes(self.docs)))

    def _measured(self, df: DataFrame, metric_expr: str) -> tuple[DataFrame, int]:
        return measured(
            compact_small_output(df, estimate_size_bytes(self.docs)), metric_expr
        )


def _anchor_lists(window: int, reach: int, texts: pa.Array) -> pa.Array:
    """Return each text's segment anchors. A periodic segment's is listed twice, as it may repeat within itself."""
    data, offsets = to_buffers(texts)
    segments = split_into_segments(data, offsets, window, reach)
    counts = 1 + segments.periodic
    return to_list_array(
        np.repeat(segments.anchors, counts),
        np.searchsorted(np.repeat(segments.starts, counts), offsets),
    )


def _piece_batches(
    window: int, reach: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for batch_slice in iter_batch_slices(
            to_buffers(batch["piece"])[1], SLICE_BYTES
        ):
            yield from _piece_rows(batch[batch_slice], window, reach)


def _piece_rows(
    batch: pa.RecordBatch, window: int, reach: int
) -> Iterator[pa.RecordBatch]:
    data, offsets = to_buffers(batch["piece"])
    starts, ends, anchors, _ = split_into_segments(data, offsets, window, reach)
    if "wanted" in batch.column_names:
        is_candidate = np.isin(
            anchors, batch["wanted"].flatten().to_numpy(), kind="sort"
        )
        starts = starts[is_candidate]
        ends = ends[is_candidate]
        anchors = anchors[is_candidate]
    row_indices = np.searchsorted(offsets, starts, "right") - 1
    lengths = ends - starts
    offsets_in_doc = (
        batch["offset"].to_numpy()[row_indices] + starts - offsets[row_indices]
    )
    for batch_slice in iter_batch_slices(lengths_to_offsets(lengths), SLICE_BYTES):
        segments = to_binary_array(
            data[concat_ranges(starts[batch_slice], lengths[batch_slice])],
            lengths_to_offsets(lengths[batch_slice]),
        ).cast(pa.binary())
        keys = batch["key"].take(row_indices[batch_slice])
        yield pa.record_batch(
            {
                "key": keys,
                "offset": offsets_in_doc[batch_slice],
                "anchor": anchors[batch_slice],
                "piece": segments,
            }
        )


def _find_repeats_in_group(group: pa.Table, window: int) -> pa.Table:
    data, offsets = to_buffers(group["piece"].combine_chunks())
    is_repeated = find_repeated_windows(
        data, offsets, group["count"].to_numpy(), window
    )
    starts, stops, run_offsets = runs(is_repeated, offsets)
    segment_indices = parent_indices(run_offsets)
    repeats = group.select(["anchor", "piece_hash"]).take(segment_indices)
    return repeats.append_column(
        "start", [starts - offsets[segment_indices]]
    ).append_column("end", [stops - offsets[segment_indices] + window - 1])


def _remove_spans(
    texts: pa.Array, spans: pa.ListArray, whole_characters: bool
) -> pa.Array:
    data, offsets = to_buffers(texts)
    text_starts = offsets[parent_indices(list_offsets(spans))]
    starts, ends = (
        np.sort(field.to_numpy() + text_starts) for field in spans.flatten().flatten()
    )
    if whole_characters:
        # A UTF-8 character has at most three continuation bytes.
        is_continuation = np.append(data & 0xC0 == 0x80, False)
        is_continuation[offsets] = False
        for _ in range(3):
            starts = starts - is_continuation[starts]
            ends = ends + is_continuation[ends]
    starts[1:] = np.maximum(starts[1:], ends[:-1])
    boundaries = np.concatenate(
        [[0], np.column_stack([starts, ends]).ravel(), [len(data)]]
    )
    is_removed = np.repeat(np.arange(len(boundaries) - 1) % 2 == 1, np.diff(boundaries))
    starts, ends, span_offsets = runs(is_removed, offsets)
    text_starts = offsets[parent_indices(span_offsets)]
    return to_struct_array(
        removed=to_list_array(
            to_struct_array(start=starts - text_starts, end=ends - text_starts),
            span_offsets,
        ),
        kept=to_binary_array(
            data[~is_removed], offsets - lengths_to_offsets(ends - starts)[span_offsets]
        ).cast(pa.binary()),
    )
